-- uses: input_tables, feeds
SELECT DISTINCT ON (transaction_id) *
FROM (FROM transactions UNION ALL SELECT * EXCLUDE (delivery_id, arrived_ts) FROM payment_deliveries)
WHERE transaction_id IS NOT NULL
ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
