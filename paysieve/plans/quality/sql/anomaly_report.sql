-- uses: input_tables
SELECT 'users' AS table_name, 'total_rows' AS anomaly_type, count(*) AS bad_rows FROM users
UNION ALL
SELECT 'transactions', unnest(['total_rows', 'invalid_amount_(<=0_or_too_large)']),
       unnest([count(*), count(*) FILTER (amount <= 0 OR amount > 100000)])
FROM transactions
UNION ALL
SELECT 'transactions', 'sender_or_receiver_not_in_users', count(*) - count(s.user_id || r.user_id)
FROM transactions LEFT JOIN users s ON s.user_id = sender_user_id LEFT JOIN users r ON r.user_id = receiver_user_id
UNION ALL
SELECT 'app_events', 'total_rows', count(*) FROM app_events
UNION ALL
SELECT 'app_events', 'event_user_not_in_users', count(user_id) FROM app_events ANTI JOIN users USING (user_id)
