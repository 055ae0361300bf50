-- uses: input_tables, feeds, clean_rows
WITH late AS (
    SELECT DISTINCT ON (user_id) user_id, signup_ts
    FROM user_deliveries ANTI JOIN users USING (user_id)
    ORDER BY changed_ts DESC, delivery_id DESC
),
everyone AS (FROM signups UNION ALL FROM late)
SELECT p.*
FROM winners p ANTI JOIN clean_payments USING (transaction_id)
JOIN everyone s ON s.user_id = sender_user_id AND s.signup_ts <= created_ts
JOIN everyone r ON r.user_id = receiver_user_id AND r.signup_ts <= created_ts
WHERE amount > 0 AND amount <= 100000 AND currency IS NOT NULL AND status IS NOT NULL
