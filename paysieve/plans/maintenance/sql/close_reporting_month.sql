-- uses: input_tables, clean_rows
SELECT *, CASE WHEN created_ts < TIMESTAMP '2026-01-01' THEN 'before'
               WHEN created_ts >= TIMESTAMP '2026-02-01' THEN 'after'
               ELSE 'inside' END AS window_state
FROM silver_payments
