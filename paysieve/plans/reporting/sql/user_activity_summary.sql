-- uses: input_tables, clean_rows
WITH sent AS (
    SELECT sender_user_id AS user_id, count(*) AS n, sum(amount) AS total, min(created_ts) AS first_ts
    FROM clean_payments WHERE status = 'succeeded' GROUP BY ALL
),
received AS (
    SELECT receiver_user_id AS user_id, count(*) AS n, sum(amount) AS total
    FROM clean_payments WHERE status = 'succeeded' GROUP BY ALL
),
seen AS (SELECT user_id, count(DISTINCT event_ts::DATE) AS n, max(event_ts) AS last_ts FROM silver_events GROUP BY ALL)
SELECT user_id, signup_ts, coalesce(sent.n, 0) AS sent_payments, coalesce(sent.total, 0) AS sent_amount,
       coalesce(received.n, 0) AS received_payments, coalesce(received.total, 0) AS received_amount,
       (epoch_us(first_ts) - epoch_us(signup_ts)) / 3.6e9 AS hours_to_first_payment,
       coalesce(seen.n, 0) AS active_days, last_ts AS last_event_ts
FROM signups LEFT JOIN sent USING (user_id) LEFT JOIN received USING (user_id) LEFT JOIN seen USING (user_id)
WHERE signup_ts IS NOT NULL
