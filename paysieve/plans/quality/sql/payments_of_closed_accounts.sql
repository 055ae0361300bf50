-- uses: input_tables, clean_rows
WITH sides AS (
    SELECT transaction_id, unnest(['sender', 'receiver']) AS role,
           unnest([sender_user_id, receiver_user_id]) AS user_id, created_ts, amount, currency
    FROM clean_payments
    WHERE status = 'succeeded'
)
SELECT sides.*
FROM sides JOIN users u ON u.user_id = sides.user_id AND signup_ts <= created_ts
GROUP BY ALL
HAVING bool_and((is_deleted AND deleted_ts < created_ts) IS TRUE)
