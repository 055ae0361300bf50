-- uses: input_tables, clean_rows
WITH firsts AS (
    SELECT *
    FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_ts NULLS LAST, status NULLS FIRST) = 1
),
revised AS (
    SELECT firsts.status AS first_status, winners.status AS current_status,
           (epoch_us(winners.created_ts) - epoch_us(firsts.created_ts)) / 1e6 AS seconds
    FROM firsts JOIN winners USING (transaction_id)
    WHERE seconds > 0
)
SELECT first_status, current_status, count(*) AS payments, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM revised
GROUP BY ALL
