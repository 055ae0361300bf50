WITH senders AS (
    SELECT sum(amount) AS volume, count(*) AS payments
    FROM {namespace}.silver_transactions
    WHERE status = 'succeeded'
    GROUP BY sender_user_id
)
SELECT avg(CAST(volume AS DOUBLE) / payments) AS avg_transaction_size_per_user
FROM senders
