-- uses: input_tables, feeds, clean_rows
SELECT delivery_id, transaction_id, CASE
    WHEN transaction_id || created_ts || sender_user_id || receiver_user_id || amount || currency || status IS NULL
        THEN 'missing_field'
    WHEN amount <= 0 OR amount > 100000 THEN 'invalid_amount'
    WHEN s.signup_ts IS NULL OR r.signup_ts IS NULL THEN 'unknown_party'
    WHEN created_ts < greatest(s.signup_ts, r.signup_ts) THEN 'before_signup'
    ELSE 'accepted' END AS outcome
FROM payment_deliveries
LEFT JOIN signups s ON s.user_id = sender_user_id
LEFT JOIN signups r ON r.user_id = receiver_user_id
