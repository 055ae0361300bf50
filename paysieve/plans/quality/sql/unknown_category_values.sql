-- uses: input_tables
WITH cells(table_name, column_name, value, known) AS (
    SELECT 'users', 'country', country, ['GB', 'US', 'ES', 'BR', 'NG', 'DE', 'FR', 'IN', 'MX', 'PH'] FROM users
    UNION ALL SELECT 'users', 'kyc_status', kyc_status, ['none', 'pending', 'approved', 'rejected'] FROM users
    UNION ALL SELECT 'users', 'device_os', device_os, ['ios', 'android', 'web'] FROM users
    UNION ALL SELECT 'transactions', 'currency', currency, ['GBP', 'USD', 'EUR'] FROM transactions
    UNION ALL SELECT 'transactions', 'status', status, ['succeeded', 'failed', 'reversed'] FROM transactions
    UNION ALL SELECT 'transactions', 'channel', channel, ['p2p_send', 'p2p_request', 'p2p_qr'] FROM transactions
    UNION ALL
    SELECT 'app_events', 'event_type', event_type, ['login', 'page_view', 'button_click', 'p2p_initiate', 'p2p_confirm']
    FROM app_events
    UNION ALL SELECT 'app_events', 'platform', platform, ['ios', 'android', 'web'] FROM app_events
),
strays AS (SELECT *, count(*) AS row_count FROM cells WHERE NOT list_contains(known, value) GROUP BY ALL)
SELECT table_name, column_name, value, row_count,
       [k FOR k IN known IF lower(k) = lower(trim(value, ' ')) AND strlen(value) = length(value)][1] AS suggestion
FROM strays
