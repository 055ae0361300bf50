-- uses: csv_records
SELECT * FROM app_events
