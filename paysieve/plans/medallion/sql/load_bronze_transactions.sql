-- uses: csv_records
SELECT * FROM transactions
