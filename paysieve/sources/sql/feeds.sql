-- The feeds, with instants as UTC clock readings.
user_deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_ts)) AS arrived_ts,
                      make_timestamp(epoch_us(changed_ts)) AS changed_ts,
                      make_timestamp(epoch_us(signup_ts)) AS signup_ts,
                      make_timestamp(epoch_us(deleted_ts)) AS deleted_ts)
    FROM user_feed
),
payment_deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_ts)) AS arrived_ts,
                      make_timestamp(epoch_us(created_ts)) AS created_ts)
    FROM transaction_feed
),
event_deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_ts)) AS arrived_ts,
                      make_timestamp(epoch_us(event_ts)) AS event_ts)
    FROM event_feed
)
