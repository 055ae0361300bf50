-- uses: input_tables
SELECT created_ts::DATE::TIMESTAMP AS day, sum(amount) AS volume
FROM transactions
WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000 AND created_ts IS NOT NULL
GROUP BY ALL
