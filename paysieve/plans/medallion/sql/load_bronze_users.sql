-- uses: csv_records
SELECT * FROM users
