-- uses: input_tables
SELECT * FROM app_events ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
