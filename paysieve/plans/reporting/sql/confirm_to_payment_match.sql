-- uses: input_tables, clean_rows
SELECT DISTINCT ON (event_id, user_id, event_ts)
       event_id, user_id, event_ts, transaction_id, status,
       (epoch_us(created_ts) - epoch_us(event_ts)) / 1e6 AS lag_seconds
FROM silver_events
LEFT JOIN clean_payments ON sender_user_id = user_id AND created_ts BETWEEN event_ts AND event_ts + INTERVAL 300 SECOND
WHERE event_type = 'p2p_confirm'
ORDER BY created_ts, transaction_id
