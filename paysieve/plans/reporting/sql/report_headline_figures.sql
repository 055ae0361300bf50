-- uses: input_tables
SELECT coalesce(sum(amount), 0) AS total_volume, active_users,
       format('{:,}', round(total_volume)::HUGEINT - (total_volume % 2 = 0.5)::INT) AS total_volume_text,
       format('{:,}', active_users) AS active_users_text
FROM (SELECT count(DISTINCT user_id) AS active_users FROM app_events)
LEFT JOIN transactions ON status = 'succeeded' AND amount > 0 AND amount <= 100000
GROUP BY active_users
