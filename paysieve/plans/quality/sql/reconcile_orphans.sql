-- uses: input_tables, feeds
WITH mentions AS (
    SELECT sender_user_id AS user_id, 'sent' AS role, created_ts AS ts FROM transactions
    UNION ALL SELECT receiver_user_id, 'received', created_ts FROM transactions
    UNION ALL SELECT user_id, 'event', event_ts FROM app_events
)
SELECT user_id, count(*) FILTER (role = 'sent') AS sent_rows, count(*) FILTER (role = 'received') AS received_rows,
       count(*) FILTER (role = 'event') AS event_rows, min(ts) AS first_seen_ts,
       (SELECT min(arrived_ts) FROM user_deliveries d WHERE d.user_id = mentions.user_id) AS resolved_ts
FROM mentions ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
