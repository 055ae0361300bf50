-- uses: input_tables
WITH records AS (
    SELECT 'users' AS table_name, user_id AS key_value,
           ['signup_ts', 'country', 'kyc_status', 'device_os', 'is_deleted', 'deleted_ts'] AS names,
           [signup_ts::VARCHAR, country, kyc_status, device_os, is_deleted::VARCHAR, deleted_ts::VARCHAR] AS fields
    FROM users
    UNION ALL
    SELECT 'transactions', transaction_id,
           ['created_ts', 'sender_user_id', 'receiver_user_id', 'amount', 'currency', 'status', 'channel'],
           [created_ts::VARCHAR, sender_user_id, receiver_user_id, amount::VARCHAR, currency, status, channel]
    FROM transactions
    UNION ALL
    SELECT 'app_events', event_id,
           ['event_ts', 'user_id', 'event_type', 'session_id', 'page', 'button_id', 'platform'],
           [event_ts::VARCHAR, user_id, event_type, session_id, page, button_id, platform]
    FROM app_events
),
repeated AS (
    SELECT table_name, key_value, names, count(*) AS row_count, list(DISTINCT fields) AS variants
    FROM records
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
)
SELECT table_name, key_value, row_count, len(variants) AS distinct_rows,
       coalesce(array_to_string(
           [names[i] FOR i IN range(1, len(names) + 1)
            IF len([v FOR v IN variants IF v[i] IS DISTINCT FROM variants[1][i]]) > 0], ','), '') AS differing_columns
FROM repeated
