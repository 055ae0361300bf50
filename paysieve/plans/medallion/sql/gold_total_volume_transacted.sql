-- uses: input_tables, clean_rows
SELECT sum(amount) AS total_volume_transacted FROM silver_successes
