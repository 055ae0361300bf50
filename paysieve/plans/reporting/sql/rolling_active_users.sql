-- uses: input_tables, clean_rows
WITH days AS (SELECT DATE '2026-01-01' + range::INT AS day FROM range(31)),
active AS (SELECT DISTINCT event_ts::DATE AS active_on, user_id FROM silver_events)
SELECT day, count(DISTINCT user_id) FILTER (active_on = day) AS dau,
       count(DISTINCT user_id) FILTER (active_on > day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM days LEFT JOIN active ON active_on BETWEEN day - 27 AND day
GROUP BY day
