-- uses: input_tables
SELECT * REPLACE (is_deleted IS TRUE AS is_deleted) FROM users WHERE user_id IS NOT NULL AND signup_ts IS NOT NULL
