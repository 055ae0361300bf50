-- The records of the three line tables, and the well-formed ones as users, transactions and app_events.
csv_lines AS (
    SELECT 'users' AS entity, 'user_id,signup_ts,country,kyc_status,device_os,is_deleted,deleted_ts' AS header, *
    FROM users_csv
    UNION ALL
    SELECT 'transactions',
           'transaction_id,created_ts,sender_user_id,receiver_user_id,amount,currency,status,channel', *
    FROM transactions_csv
    UNION ALL
    SELECT 'app_events', 'event_id,event_ts,user_id,event_type,session_id,page,button_id,platform', *
    FROM app_events_csv
),
csv_records AS (SELECT * FROM csv_lines WHERE line_no > 1 AND line <> ''),
csv_fields AS (
    SELECT entity, file_name,
           [nullif(CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END, '')
            FOR piece IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f,
           [CASE WHEN regexp_full_match(
                     value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                 THEN make_timestamp(epoch_us(try_cast(value AS TIMESTAMPTZ))) END
            FOR value IN f] AS instants
    FROM csv_records
    SEMI JOIN (SELECT entity, file_name FROM csv_lines WHERE line_no = 1 AND line = header) USING (entity, file_name)
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
),
users AS (
    SELECT f[1] AS user_id, instants[2] AS signup_ts, f[3] AS country, f[4] AS kyc_status, f[5] AS device_os,
           lower(f[6]) = 'true' AS is_deleted, instants[7] AS deleted_ts
    FROM csv_fields
    WHERE entity = 'users' AND len(f) = 7
      AND (f[2] IS NULL OR instants[2] IS NOT NULL)
      AND (f[6] IS NULL OR lower(f[6]) IN ('true', 'false'))
      AND (f[7] IS NULL OR instants[7] IS NOT NULL)
),
transactions AS (
    SELECT f[1] AS transaction_id, instants[2] AS created_ts, f[3] AS sender_user_id, f[4] AS receiver_user_id,
           try_cast(f[5] AS DECIMAL(38, 9)) AS amount, f[6] AS currency, f[7] AS status, f[8] AS channel
    FROM csv_fields
    WHERE entity = 'transactions' AND len(f) = 8
      AND (f[2] IS NULL OR instants[2] IS NOT NULL)
      AND (f[5] IS NULL OR regexp_full_match(f[5], '-?\d{1,29}(\.\d{1,9})?'))
),
app_event_records AS (
    SELECT f[1] AS event_id, instants[2] AS event_ts, f[3] AS user_id, f[4] AS event_type, f[5] AS session_id,
           f[6] AS page, f[7] AS button_id, f[8] AS platform, file_name
    FROM csv_fields
    WHERE entity = 'app_events' AND len(f) = 8 AND (f[2] IS NULL OR instants[2] IS NOT NULL)
),
app_events AS (SELECT * EXCLUDE (file_name) FROM app_event_records)
