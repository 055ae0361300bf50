-- uses: input_tables, clean_rows
SELECT sender_user_id AS user_id, avg(amount) AS avg_txn_amount_sent FROM silver_successes GROUP BY ALL
