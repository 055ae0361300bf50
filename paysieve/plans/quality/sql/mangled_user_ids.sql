-- uses: input_tables
WITH mentions AS (
    SELECT sender_user_id AS user_id, 'sent' AS role FROM transactions
    UNION ALL SELECT receiver_user_id, 'received' FROM transactions
    UNION ALL SELECT user_id, 'event' FROM app_events
),
spellings AS (
    SELECT replace(lower(trim(user_id, ' ')), '-', '') AS spelling, min(user_id) AS proposed_user_id
    FROM users
    GROUP BY ALL
    HAVING count(DISTINCT user_id) = 1
)
SELECT user_id, proposed_user_id, count(*) FILTER (role = 'sent') AS sent_rows,
       count(*) FILTER (role = 'received') AS received_rows, count(*) FILTER (role = 'event') AS event_rows
FROM mentions ANTI JOIN users USING (user_id)
JOIN spellings ON spelling = replace(lower(trim(user_id, ' ')), '-', '')
GROUP BY ALL
