-- uses: input_tables
SELECT * FROM transactions WHERE amount <= 0 OR amount > 100000
