-- uses: feeds
SELECT DISTINCT ON (event_id) * FROM event_deliveries WHERE event_id IS NOT NULL ORDER BY arrived_ts, delivery_id
