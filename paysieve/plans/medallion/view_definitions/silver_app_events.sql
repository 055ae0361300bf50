SELECT events.*
FROM {namespace}.bronze_app_events events
JOIN {namespace}.silver_users account
  ON account.user_id = events.user_id
 AND event_ts BETWEEN signup_ts AND coalesce(CASE WHEN is_deleted THEN deleted_ts END, event_ts)
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
