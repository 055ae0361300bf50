-- The cleaning rules over users, transactions and app_events.
-- Materialized, or DuckDB may push a join's filter below DISTINCT ON and let a superseded version win.
winners AS MATERIALIZED (
    SELECT DISTINCT ON (transaction_id) *
    FROM transactions
    WHERE transaction_id IS NOT NULL
    ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
),
payment_pairs AS (
    SELECT p.*, s.country AS sender_country, r.country AS receiver_country
    FROM winners p
    JOIN users s ON s.user_id = p.sender_user_id AND s.signup_ts <= p.created_ts
    JOIN users r ON r.user_id = p.receiver_user_id AND r.signup_ts <= p.created_ts
    WHERE amount > 0 AND amount <= 100000 AND currency IS NOT NULL AND status IS NOT NULL
),
silver_payments AS (SELECT * EXCLUDE (sender_country, receiver_country) FROM payment_pairs),
silver_successes AS (SELECT * FROM silver_payments WHERE status = 'succeeded'),
clean_payments AS (SELECT DISTINCT * FROM silver_payments),
transfers AS (SELECT * FROM clean_payments WHERE status = 'succeeded' AND sender_user_id <> receiver_user_id),
silver_events AS (
    SELECT e.*
    FROM app_events e
    JOIN users u ON u.user_id = e.user_id AND u.signup_ts <= e.event_ts
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND (is_deleted AND deleted_ts < event_ts) IS NOT TRUE
),
signups AS (SELECT user_id, min(signup_ts) AS signup_ts FROM users WHERE user_id IS NOT NULL GROUP BY user_id)
