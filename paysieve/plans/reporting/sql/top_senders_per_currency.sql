-- uses: input_tables, clean_rows
SELECT currency, (row_number() OVER (PARTITION BY currency ORDER BY sum(amount) DESC, sender_user_id))::INT AS position,
       sender_user_id AS user_id, sum(amount) AS volume, count(*) AS payments
FROM silver_successes
GROUP BY currency, sender_user_id
QUALIFY position <= 10
