-- uses: csv_records, clean_rows
WITH loaded(item, bronze, silver) AS (
    SELECT 'users', count(*), count(*) FILTER (user_id IS NOT NULL AND signup_ts IS NOT NULL) FROM users
    UNION ALL SELECT 'transactions', count(*), (SELECT count(*) FROM silver_payments) FROM transactions
    UNION ALL SELECT 'app_events', count(*), (SELECT count(*) FROM silver_events) FROM app_events
)
SELECT 'bronze' AS layer, item, bronze::DOUBLE AS value FROM loaded
UNION ALL SELECT 'rejected', item, (SELECT count(*) FROM csv_records WHERE entity = item) - bronze FROM loaded
UNION ALL SELECT 'silver', item, silver FROM loaded
UNION ALL SELECT 'anomaly', item || ':total_rows', bronze FROM loaded
UNION ALL
SELECT 'anomaly', 'transactions:invalid_amount_(<=0_or_too_large)', count(*)
FROM transactions WHERE amount <= 0 OR amount > 100000
UNION ALL
SELECT 'anomaly', 'transactions:sender_or_receiver_not_in_users', count(*) - count(s.user_id || r.user_id)
FROM transactions LEFT JOIN users s ON s.user_id = sender_user_id LEFT JOIN users r ON r.user_id = receiver_user_id
UNION ALL
SELECT 'anomaly', 'app_events:event_user_not_in_users', count(user_id) FROM app_events ANTI JOIN users USING (user_id)
UNION ALL SELECT 'gold', 'total_volume_transacted', sum(amount)::DOUBLE FROM silver_successes
UNION ALL
SELECT 'gold', 'avg_transaction_size_per_user', avg(mean)
FROM (SELECT avg(amount) AS mean FROM silver_successes GROUP BY sender_user_id)
UNION ALL SELECT 'gold', 'dau:' || event_ts::DATE, count(DISTINCT user_id) FROM silver_events GROUP BY ALL
