-- uses: input_tables, clean_rows
SELECT day,
       (SELECT coalesce(sum(amount), 0) FROM silver_successes WHERE created_ts::DATE = day) AS volume,
       (SELECT avg((status = 'succeeded')::INT) FROM silver_payments WHERE created_ts::DATE = day) AS success_rate,
       (SELECT count(DISTINCT user_id) FROM silver_events WHERE event_ts::DATE = day) AS dau,
       (SELECT count(DISTINCT user_id) FROM app_events WHERE event_ts::DATE = day) AS raw_dau,
       (SELECT avg(((amount <= 0 OR amount > 100000) IS TRUE)::INT)
        FROM transactions WHERE created_ts::DATE = day) AS invalid_amount_rate,
       (SELECT avg((e.user_id IS DISTINCT FROM u.user_id)::INT)
        FROM app_events e LEFT JOIN signups u ON u.user_id = e.user_id WHERE event_ts::DATE = day) AS orphan_event_rate
FROM (SELECT DATE '2026-01-01' + range::INT AS day FROM range(31))
