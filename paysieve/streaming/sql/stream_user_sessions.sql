-- uses: input_tables, feeds
WITH clean AS (
    SELECT DISTINCT user_id, event_ts, event_id
    FROM event_deliveries JOIN users USING (user_id)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL
      AND signup_ts <= event_ts AND (is_deleted AND deleted_ts < event_ts) IS NOT TRUE
),
starts AS (
    SELECT user_id, event_ts AS start_ts
    FROM clean
    QUALIFY (event_ts <= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE) IS NOT TRUE
)
SELECT clean.user_id, start_ts, max(event_ts) AS end_ts, count(DISTINCT event_id) AS event_count
FROM clean ASOF JOIN starts ON starts.user_id = clean.user_id AND event_ts >= start_ts
GROUP BY ALL
