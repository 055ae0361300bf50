WITH user_days AS (
    -- The day comes from epoch arithmetic, so it is the UTC day in a session of any time zone.
    SELECT DISTINCT date_from_unix_date(CAST(floor(unix_seconds(event_ts) / 86400) AS INT)) AS day, user_id
    FROM {namespace}.silver_app_events
)
SELECT day, count(*) AS dau
FROM user_days
GROUP BY day
