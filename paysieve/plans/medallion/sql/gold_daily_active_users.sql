-- uses: input_tables, clean_rows
SELECT event_ts::DATE AS day, count(DISTINCT user_id) AS dau FROM silver_events GROUP BY ALL
