SELECT user_id, signup_ts, country, kyc_status, device_os, is_deleted IS TRUE AS is_deleted, deleted_ts
FROM {namespace}.bronze_users
WHERE user_id IS NOT NULL AND signup_ts IS NOT NULL
