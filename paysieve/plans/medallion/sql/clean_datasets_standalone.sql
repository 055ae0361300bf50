-- uses: input_tables
SELECT e.*
FROM app_events e
JOIN users u ON u.user_id = e.user_id AND u.signup_ts <= e.event_ts
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
  AND (is_deleted IS FALSE OR deleted_ts IS NULL OR event_ts <= deleted_ts)
