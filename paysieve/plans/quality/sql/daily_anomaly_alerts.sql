-- uses: input_tables, clean_rows
WITH verdicts AS (
    SELECT 'transactions' AS table_name, created_ts::DATE AS day,
           transaction_id IS NOT NULL AND row_number() OVER (PARTITION BY day, transaction_id) > 1 AS duplicate,
           transaction_id || sender_user_id || receiver_user_id || amount || currency || status IS NULL
               AS missing_field,
           sender_user_id IS DISTINCT FROM s.user_id OR receiver_user_id IS DISTINCT FROM r.user_id AS unknown_user,
           (created_ts < s.signup_ts OR created_ts < r.signup_ts) IS TRUE AS before_signup,
           (amount <= 0 OR amount > 100000) IS TRUE AS invalid_amount
    FROM transactions
    LEFT JOIN signups s ON s.user_id = sender_user_id
    LEFT JOIN signups r ON r.user_id = receiver_user_id
    UNION ALL
    SELECT 'app_events', event_ts::DATE AS day,
           event_id IS NOT NULL AND row_number() OVER (PARTITION BY day, event_id) > 1,
           event_id || e.user_id || event_type IS NULL,
           e.user_id IS DISTINCT FROM u.user_id,
           (event_ts < signup_ts) IS TRUE,
           NULL
    FROM app_events e LEFT JOIN signups u ON u.user_id = e.user_id
),
daily AS (
    SELECT table_name, day, check_name, count(*) AS total_rows, count(*) FILTER (bad) AS bad_rows
    FROM verdicts
    UNPIVOT (bad FOR check_name IN (duplicate, missing_field, unknown_user, before_signup, invalid_amount))
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, d.bad_rows / d.total_rows AS rate, sum(b.bad_rows) / sum(b.total_rows) AS baseline_rate,
       (d.bad_rows >= 5 AND d.bad_rows * sum(b.total_rows) > 2 * sum(b.bad_rows) * d.total_rows) IS TRUE AS alert
FROM daily d
LEFT JOIN daily b ON b.table_name = d.table_name AND b.check_name = d.check_name AND d.day - b.day BETWEEN 1 AND 7
GROUP BY d.table_name, d.day, d.check_name, d.total_rows, d.bad_rows
