-- uses: input_tables, clean_rows
WITH ranked AS (
    SELECT count(*) AS sent, sum(amount) AS total, avg(amount) AS mean,
           10 * (row_number() OVER (ORDER BY total DESC, sender_user_id) - 1) // count(*) OVER () + 1 AS tenth
    FROM silver_successes
    GROUP BY sender_user_id
)
SELECT tenth::INT AS decile, count(*) AS senders, sum(sent)::BIGINT AS payments, sum(total) AS volume,
       volume / (SELECT sum(total) FROM ranked) AS volume_share, volume / payments AS mean_amount,
       avg(mean) AS mean_of_sender_means
FROM ranked
GROUP BY tenth
