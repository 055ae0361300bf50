-- uses: input_tables
SELECT t.*, s.user_id IS NULL AS sender_missing, r.user_id IS NULL AS receiver_missing
FROM transactions t
LEFT JOIN users s ON s.user_id = sender_user_id
LEFT JOIN users r ON r.user_id = receiver_user_id
WHERE sender_missing OR receiver_missing
