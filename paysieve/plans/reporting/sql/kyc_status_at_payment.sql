-- uses: input_tables, feeds, clean_rows
SELECT DISTINCT ON (transaction_id)
       transaction_id, sender_user_id, created_ts,
       CASE WHEN changed_ts IS NULL THEN u.kyc_status ELSE d.kyc_status END AS kyc_status, changed_ts
FROM clean_payments
JOIN users u ON u.user_id = sender_user_id
LEFT JOIN user_deliveries d ON d.user_id = sender_user_id AND changed_ts <= created_ts
ORDER BY changed_ts DESC, delivery_id DESC, u.signup_ts, u.kyc_status
