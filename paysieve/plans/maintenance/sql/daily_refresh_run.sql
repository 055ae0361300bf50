-- uses: input_tables, feeds
WITH changed AS MATERIALIZED (
    SELECT DISTINCT ON (user_id) * FROM user_deliveries WHERE user_id IS NOT NULL
    ORDER BY changed_ts DESC, delivery_id DESC
),
accounts AS (
    FROM (FROM users ANTI JOIN changed USING (user_id) UNION ALL BY NAME FROM changed)
    WHERE user_id IS NOT NULL AND signup_ts IS NOT NULL
),
winners AS MATERIALIZED (
    SELECT DISTINCT ON (transaction_id) *
    FROM (FROM transactions UNION ALL BY NAME FROM payment_deliveries)
    WHERE transaction_id IS NOT NULL
    ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
),
payments AS (
    SELECT p.*
    FROM winners p
    JOIN accounts s ON s.user_id = sender_user_id AND s.signup_ts <= created_ts
    JOIN accounts r ON r.user_id = receiver_user_id AND r.signup_ts <= created_ts
    WHERE amount > 0 AND amount <= 100000 AND currency IS NOT NULL AND status IS NOT NULL
),
activity AS (
    SELECT user_id, event_ts::DATE AS day
    FROM (FROM app_events UNION ALL BY NAME FROM event_deliveries) JOIN accounts USING (user_id)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL
      AND signup_ts <= event_ts AND (is_deleted AND deleted_ts < event_ts) IS NOT TRUE
),
senders AS (
    SELECT sum(amount) AS total, avg(amount) AS mean FROM payments WHERE status = 'succeeded' GROUP BY sender_user_id
)
SELECT 'silver' AS layer, 'users' AS item, count(*)::DOUBLE AS value FROM accounts
UNION ALL SELECT 'silver', 'transactions', count(*) FROM payments
UNION ALL SELECT 'silver', 'app_events', count(*) FROM activity
UNION ALL SELECT 'gold', 'total_volume_transacted', sum(total) FROM senders
UNION ALL SELECT 'gold', 'avg_transaction_size_per_user', avg(mean) FROM senders
UNION ALL SELECT 'gold', 'dau:' || day, count(DISTINCT user_id) FROM activity GROUP BY day
