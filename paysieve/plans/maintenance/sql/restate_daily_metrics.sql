-- uses: input_tables, feeds, clean_rows
WITH winners_after AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (FROM transactions UNION ALL BY NAME FROM payment_deliveries)
    WHERE transaction_id IS NOT NULL
    ORDER BY created_ts DESC NULLS LAST, sender_user_id, receiver_user_id, amount, currency, status, channel
),
facts AS (
    SELECT created_ts::DATE AS day, amount AS amount_before FROM silver_successes
    UNION ALL BY NAME
    SELECT created_ts::DATE AS day, amount AS amount_after
    FROM winners_after
    JOIN users s ON s.user_id = sender_user_id AND s.signup_ts <= created_ts
    JOIN users r ON r.user_id = receiver_user_id AND r.signup_ts <= created_ts
    WHERE amount > 0 AND amount <= 100000 AND currency IS NOT NULL AND status = 'succeeded'
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day, user_id AS user_before, user_id AS user_after FROM silver_events
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day, user_id AS user_after
    FROM event_deliveries JOIN users USING (user_id)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL
      AND signup_ts <= event_ts AND (is_deleted AND deleted_ts < event_ts) IS NOT TRUE
)
SELECT day, coalesce(sum(amount_before), 0) AS volume_before, coalesce(sum(amount_after), 0) AS volume_after,
       count(DISTINCT user_before) AS dau_before, count(DISTINCT user_after) AS dau_after,
       volume_before <> volume_after OR dau_before <> dau_after AS restated
FROM facts
GROUP BY day
