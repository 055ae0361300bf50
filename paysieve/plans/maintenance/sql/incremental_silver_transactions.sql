-- uses: input_tables, feeds
WITH merged AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (FROM transactions UNION ALL SELECT * EXCLUDE (delivery_id, arrived_ts) FROM payment_deliveries)
    WHERE transaction_id IS NOT NULL
    ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
)
SELECT merged.*
FROM merged
JOIN users s ON s.user_id = sender_user_id AND s.signup_ts <= created_ts
JOIN users r ON r.user_id = receiver_user_id AND r.signup_ts <= created_ts
WHERE amount > 0 AND amount <= 100000 AND currency IS NOT NULL AND status IS NOT NULL
