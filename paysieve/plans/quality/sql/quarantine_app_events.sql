-- uses: input_tables
WITH counted AS (
    SELECT *,
           (SELECT count(signup_ts) FROM users u WHERE u.user_id = e.user_id) AS signed_up,
           (SELECT count(*) FROM users u WHERE u.user_id = e.user_id AND signup_ts <= event_ts) AS opened,
           (SELECT count(*) FROM users u
            WHERE u.user_id = e.user_id AND signup_ts <= event_ts AND is_deleted AND deleted_ts < event_ts) AS closed
    FROM app_events e
)
SELECT * EXCLUDE (signed_up, opened, closed), concat_ws(',',
    CASE WHEN event_id || event_ts || user_id || event_type IS NULL THEN 'missing_field' END,
    CASE WHEN user_id IS NOT NULL AND signed_up = 0 THEN 'unknown_user' END,
    CASE WHEN event_ts IS NOT NULL AND signed_up > 0 AND opened = 0 THEN 'before_signup' END,
    CASE WHEN opened > 0 AND closed = opened THEN 'after_deletion' END) AS reasons
FROM counted
WHERE reasons <> ''
