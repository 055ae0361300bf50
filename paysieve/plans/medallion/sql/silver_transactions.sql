-- uses: input_tables, clean_rows
SELECT * FROM silver_payments
