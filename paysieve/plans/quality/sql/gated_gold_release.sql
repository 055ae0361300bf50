-- uses: input_tables, clean_rows
WITH facts AS (
    SELECT created_ts::DATE AS day,
           (transaction_id || currency || status IS NOT NULL AND amount > 0 AND amount <= 100000
            AND s.signup_ts <= created_ts AND r.signup_ts <= created_ts) IS NOT TRUE AS bad_payment
    FROM transactions
    LEFT JOIN signups s ON s.user_id = sender_user_id
    LEFT JOIN signups r ON r.user_id = receiver_user_id
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day,
           event_id || event_type IS NULL OR NOT EXISTS (
               FROM users u
               WHERE u.user_id = e.user_id AND signup_ts <= event_ts AND (is_deleted AND deleted_ts < event_ts) IS NOT TRUE
           ) AS bad_event
    FROM app_events e
    UNION ALL BY NAME
    SELECT created_ts::DATE AS day, amount FROM silver_successes
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day, user_id FROM silver_events
)
SELECT day, avg(bad_payment::INTEGER) AS payment_reject_rate, avg(bad_event::INTEGER) AS event_reject_rate,
       concat_ws(',',
           CASE WHEN (100 * sum(bad_payment::INTEGER) > 10 * count(bad_payment)) IS NOT FALSE THEN 'transactions' END,
           CASE WHEN (100 * sum(bad_event::INTEGER) > 7 * count(bad_event)) IS NOT FALSE THEN 'app_events' END
       ) AS failed_checks,
       failed_checks = '' AS published, coalesce(sum(amount), 0) AS volume, count(DISTINCT user_id) AS dau
FROM facts
WHERE day IS NOT NULL
GROUP BY day
