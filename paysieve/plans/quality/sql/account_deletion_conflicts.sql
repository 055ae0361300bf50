-- uses: input_tables
SELECT *, concat_ws(',',
    CASE WHEN deleted_ts IS NULL THEN CASE WHEN is_deleted THEN 'flag_without_time' END
         WHEN is_deleted IS FALSE THEN 'time_with_false_flag'
         WHEN is_deleted IS NULL THEN 'time_with_unknown_flag' END,
    CASE WHEN deleted_ts < signup_ts THEN 'deleted_before_signup' END) AS conflicts
FROM users
WHERE conflicts <> ''
