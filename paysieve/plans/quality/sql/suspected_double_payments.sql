-- uses: input_tables, clean_rows
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, sender_user_id, amount,
       (epoch_us(created_ts) - lag(epoch_us(created_ts)) OVER alike) / 1e6 AS gap_seconds
FROM clean_payments
WHERE status = 'succeeded'
WINDOW alike AS (PARTITION BY sender_user_id, receiver_user_id, amount, currency ORDER BY created_ts, transaction_id)
QUALIFY gap_seconds <= 60
