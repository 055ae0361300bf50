-- uses: input_tables, clean_rows
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
    ) AS recency
    FROM transactions
),
headline AS (
    SELECT amount, CASE
        WHEN transaction_id IS NULL THEN 'no_id'
        WHEN recency > 1 THEN 'superseded'
        WHEN created_ts || sender_user_id || receiver_user_id || currency IS NULL THEN 'missing_field'
        WHEN s.signup_ts IS NULL OR r.signup_ts IS NULL THEN 'unknown_party'
        WHEN created_ts < greatest(s.signup_ts, r.signup_ts) THEN 'before_signup' END AS loss
    FROM numbered
    LEFT JOIN signups s ON s.user_id = sender_user_id
    LEFT JOIN signups r ON r.user_id = receiver_user_id
    WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000
),
entries AS (
    SELECT 'headline' AS item, amount FROM headline
    UNION ALL SELECT loss, amount FROM headline
    UNION ALL SELECT 'trusted', amount FROM silver_successes
    UNION ALL
    SELECT 'repeated_users', amount FROM silver_successes QUALIFY row_number() OVER (PARTITION BY transaction_id) > 1
)
SELECT item, count(amount) AS payment_rows, coalesce(sum(amount), 0) AS volume
FROM unnest(['headline', 'no_id', 'superseded', 'missing_field', 'unknown_party', 'before_signup', 'repeated_users',
             'trusted']) items(item)
LEFT JOIN entries USING (item)
GROUP BY item
