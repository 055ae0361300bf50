-- uses: input_tables
WITH texts AS (
    SELECT 'users' AS table_name,
           [user_id, replace(strftime(signup_ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''), country, kyc_status,
            device_os, CASE is_deleted WHEN true THEN 'True' WHEN false THEN 'False' END,
            replace(strftime(deleted_ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')] AS fields
    FROM users
    UNION ALL
    SELECT 'transactions',
           [transaction_id, replace(strftime(created_ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''), sender_user_id,
            receiver_user_id, regexp_replace(rtrim(amount::VARCHAR, '0'), '\.$', '.0'), currency, status, channel]
    FROM transactions
    UNION ALL
    SELECT 'app_events',
           [event_id, replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''), user_id, event_type,
            session_id, page, button_id, platform]
    FROM app_events
)
SELECT table_name,
       array_to_string([CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                             ELSE coalesce(field, '') END
                        FOR field IN fields], ',') AS record
FROM texts
