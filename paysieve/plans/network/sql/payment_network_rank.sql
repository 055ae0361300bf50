-- uses: input_tables, clean_rows
WITH RECURSIVE flows AS (
    SELECT sender_user_id, receiver_user_id, sum(amount) / sum(sum(amount)) OVER (PARTITION BY sender_user_id) AS part
    FROM transfers
    GROUP BY sender_user_id, receiver_user_id
),
members AS (
    SELECT user_id, count(*) OVER () AS n
    FROM (SELECT sender_user_id AS user_id FROM flows UNION SELECT receiver_user_id FROM flows)
),
scores(step, user_id, score) AS (
    SELECT 0, user_id, 1 / n FROM members
    UNION ALL
    -- What no edge passed on belongs to users who sent nothing, and is spread evenly.
    SELECT (SELECT max(step) + 1 FROM scores), user_id,
           0.15 / n + 0.85 * (coalesce(passed, 0) + (1 - sum(passed) OVER ()) / n)
    FROM members
    LEFT JOIN (
        SELECT receiver_user_id AS user_id, sum(score * part) AS passed
        FROM scores JOIN flows ON sender_user_id = user_id
        GROUP BY receiver_user_id
    ) USING (user_id)
    WHERE (SELECT max(step) FROM scores) < 20
)
SELECT user_id, score FROM scores WHERE step = 20
