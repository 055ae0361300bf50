-- uses: input_tables
SELECT event_ts::DATE::TIMESTAMP AS day, count(DISTINCT user_id) AS dau
FROM app_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
