-- uses: input_tables, clean_rows
WITH members AS (
    SELECT user_id, date_trunc('week', signup_ts)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM signups
)
SELECT cohort_week, ((event_ts::DATE - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN silver_events USING (user_id)
GROUP BY cohort_week, week_offset, cohort_users
