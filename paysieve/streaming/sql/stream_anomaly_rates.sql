-- uses: input_tables, feeds, clean_rows
WITH verdicts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, arrived_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           transaction_id || created_ts || sender_user_id || receiver_user_id || amount || currency || status IS NULL
               AS is_incomplete,
           amount <= 0 OR amount > 100000 AS is_invalid,
           s.user_id IS NULL OR r.user_id IS NULL AS is_unknown
    FROM payment_deliveries
    LEFT JOIN signups s ON s.user_id = sender_user_id
    LEFT JOIN signups r ON r.user_id = receiver_user_id
)
SELECT window_start, count(*) AS deliveries, count(*) FILTER (is_incomplete) AS missing_field,
       count(*) FILTER (is_invalid) AS invalid_amount, count(*) FILTER (is_unknown) AS unknown_party,
       count(*) FILTER (is_incomplete OR is_invalid OR is_unknown) / count(*) AS anomaly_rate
FROM verdicts
GROUP BY window_start
