-- uses: input_tables, clean_rows
WITH days AS (SELECT DATE '2026-01-01' + range::INT AS day FROM range(31)),
paid AS (SELECT created_ts::DATE AS paid_on, sum(amount) AS amount FROM silver_successes GROUP BY ALL)
SELECT day,
       coalesce(sum(amount) FILTER (paid_on = day), 0) AS volume,
       coalesce(sum(amount) FILTER (paid_on >= DATE '2026-01-01'), 0) AS month_to_date,
       coalesce(sum(amount) FILTER (paid_on > day - 7), 0) / 7 AS mean_7d,
       volume / sum(amount) FILTER (paid_on = day - 7) - 1 AS week_over_week
FROM days LEFT JOIN paid ON paid_on <= day
GROUP BY day
