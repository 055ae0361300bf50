SELECT sum(amount) AS total_volume_transacted
FROM {namespace}.silver_transactions
WHERE status = 'succeeded'
