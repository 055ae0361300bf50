-- uses: input_tables, feeds
WITH changed AS (
    SELECT DISTINCT ON (user_id) * EXCLUDE (delivery_id, arrived_ts)
    FROM user_deliveries
    WHERE user_id IS NOT NULL
    ORDER BY changed_ts DESC, delivery_id DESC
)
SELECT * FROM users ANTI JOIN changed USING (user_id)
UNION ALL BY NAME
SELECT * FROM changed
