-- uses: input_tables, clean_rows
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
    ) AS recency
    FROM transactions
)
SELECT t.* EXCLUDE (recency), concat_ws(',',
    CASE WHEN transaction_id || created_ts || sender_user_id || receiver_user_id || amount || currency || status IS NULL
         THEN 'missing_field' END,
    CASE WHEN transaction_id IS NOT NULL AND recency > 1 THEN 'superseded' END,
    CASE WHEN amount <= 0 OR amount > 100000 THEN 'invalid_amount' END,
    CASE WHEN sender_user_id IS NOT NULL AND s.signup_ts IS NULL THEN 'unknown_sender' END,
    CASE WHEN receiver_user_id IS NOT NULL AND r.signup_ts IS NULL THEN 'unknown_receiver' END,
    CASE WHEN created_ts < s.signup_ts THEN 'before_sender_signup' END,
    CASE WHEN created_ts < r.signup_ts THEN 'before_receiver_signup' END) AS reasons
FROM numbered t
LEFT JOIN signups s ON s.user_id = sender_user_id
LEFT JOIN signups r ON r.user_id = receiver_user_id
WHERE reasons <> ''
