-- uses: input_tables, clean_rows
SELECT event_ts::DATE::TIMESTAMP AS day, count(DISTINCT user_id) AS dau
FROM silver_events
GROUP BY ALL
ORDER BY day
LIMIT 5
