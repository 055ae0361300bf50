-- uses: input_tables, clean_rows
SELECT avg(mean) AS avg_transaction_size_per_user
FROM (SELECT avg(amount) AS mean FROM silver_successes GROUP BY sender_user_id)
