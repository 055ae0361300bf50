-- uses: input_tables
SELECT *, CASE WHEN created_ts < TIMESTAMP '2026-01-01' THEN TIMESTAMP '2026-01-01'
               WHEN created_ts >= TIMESTAMP '2026-02-01' THEN TIMESTAMP '2026-01-31 23:59:59'
               ELSE created_ts END AS clamped_ts
FROM transactions
