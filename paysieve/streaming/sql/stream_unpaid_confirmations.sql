-- uses: feeds
SELECT delivery_id, event_id, user_id, event_ts
FROM event_deliveries
WHERE event_type = 'p2p_confirm' AND user_id IS NOT NULL AND event_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_deliveries
                  WHERE sender_user_id = user_id AND created_ts BETWEEN event_ts AND event_ts + INTERVAL 300 SECOND)
