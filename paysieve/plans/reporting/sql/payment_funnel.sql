-- uses: input_tables, clean_rows
WITH steps AS (
    SELECT DISTINCT user_id, session_id, event_ts, event_type FROM silver_events WHERE session_id IS NOT NULL
),
viewing AS (
    SELECT *, bool_or(event_type = 'page_view') OVER so_far AS has_viewed
    FROM steps WINDOW so_far AS (PARTITION BY user_id, session_id ORDER BY event_ts)
),
initiating AS (
    SELECT *, bool_or(has_viewed AND event_type = 'p2p_initiate') OVER so_far AS has_initiated
    FROM viewing WINDOW so_far AS (PARTITION BY user_id, session_id ORDER BY event_ts)
),
reached AS (
    SELECT min(event_ts)::DATE AS day, bool_or(has_viewed) AS did_view, bool_or(has_initiated) AS did_initiate,
           bool_or(has_initiated AND event_type = 'p2p_confirm') AS did_confirm
    FROM initiating
    GROUP BY user_id, session_id
)
SELECT day, count(*) AS sessions, count(*) FILTER (did_view) AS viewed, count(*) FILTER (did_initiate) AS initiated,
       count(*) FILTER (did_confirm) AS confirmed, confirmed / nullif(initiated, 0) AS conversion
FROM reached
GROUP BY day
