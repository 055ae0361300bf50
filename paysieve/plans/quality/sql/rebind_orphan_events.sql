-- uses: input_tables
WITH owners AS (
    SELECT session_id, min(user_id) AS proposed_user_id
    FROM app_events SEMI JOIN users USING (user_id)
    GROUP BY session_id
    HAVING count(DISTINCT user_id) = 1
)
SELECT e.*, proposed_user_id FROM app_events e ANTI JOIN users USING (user_id) JOIN owners USING (session_id)
