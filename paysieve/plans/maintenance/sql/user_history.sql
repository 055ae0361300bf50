-- uses: feeds
WITH settled AS (
    SELECT DISTINCT ON (user_id, changed_ts) *,
           struct_pack(signup_ts, country, kyc_status, device_os, is_deleted, deleted_ts) AS state
    FROM user_deliveries
    WHERE user_id IS NOT NULL
    ORDER BY delivery_id DESC
),
changes AS (
    SELECT * FROM settled QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY changed_ts)
)
SELECT user_id, state.*, changed_ts AS valid_from,
       lead(changed_ts) OVER (PARTITION BY user_id ORDER BY changed_ts) AS valid_to
FROM changes
