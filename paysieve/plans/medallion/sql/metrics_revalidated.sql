-- uses: input_tables, clean_rows
-- Cleaning silver again must lead to the gold figures.
SELECT 'total_volume_transacted' AS metric, NULL::TIMESTAMP AS day, sum(amount)::DOUBLE AS value FROM silver_successes
UNION ALL
SELECT 'avg_transaction_size_per_user', NULL, avg(mean)
FROM (SELECT avg(amount) AS mean FROM silver_successes GROUP BY sender_user_id)
UNION ALL
SELECT 'dau', event_ts::DATE::TIMESTAMP, count(DISTINCT user_id) FROM silver_events GROUP BY ALL
