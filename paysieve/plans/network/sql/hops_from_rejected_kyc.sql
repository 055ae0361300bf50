-- uses: input_tables, clean_rows
WITH RECURSIVE reached(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM users WHERE kyc_status = 'rejected' AND user_id IS NOT NULL
    UNION ALL
    SELECT receiver_user_id, min(hops) + 1, min(source_user_id)
    FROM reached JOIN transfers ON sender_user_id = user_id
    WHERE receiver_user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY receiver_user_id
)
SELECT * FROM reached
