-- uses: input_tables, clean_rows
WITH RECURSIVE firsts AS (
    SELECT DISTINCT ON (user_id) user_id, nullif(sender_user_id, user_id) AS introducer_id
    FROM (SELECT *, unnest([sender_user_id, receiver_user_id]) AS user_id FROM transfers)
    ORDER BY created_ts, transaction_id
),
chains AS (
    SELECT *, user_id AS root_id, 0 AS depth FROM firsts WHERE introducer_id IS NULL
    UNION ALL
    SELECT firsts.*, root_id, depth + 1 FROM firsts JOIN chains ON chains.user_id = firsts.introducer_id
)
SELECT * FROM chains
