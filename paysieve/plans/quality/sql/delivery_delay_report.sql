-- uses: feeds
WITH delays AS (
    SELECT 'user_feed' AS feed, arrived_ts, (epoch_us(arrived_ts) - epoch_us(changed_ts)) / 1e6 AS delay
    FROM user_deliveries
    UNION ALL
    SELECT 'transaction_feed', arrived_ts, (epoch_us(arrived_ts) - epoch_us(created_ts)) / 1e6 FROM payment_deliveries
    UNION ALL
    SELECT 'event_feed', arrived_ts, (epoch_us(arrived_ts) - epoch_us(event_ts)) / 1e6 FROM event_deliveries
)
SELECT feed, arrived_ts::DATE AS day, count(*) AS deliveries, count(*) - count(delay) AS undated,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 86400) AS late,
       list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS p50_seconds,
       list(delay ORDER BY delay)[(95 * count(delay) + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY feed, day
