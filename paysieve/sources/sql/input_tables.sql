-- The input tables under short names, with instants as UTC clock readings so that no session setting matters.
users AS (
    SELECT * REPLACE (make_timestamp(epoch_us(signup_ts)) AS signup_ts,
                      make_timestamp(epoch_us(deleted_ts)) AS deleted_ts)
    FROM bronze_users
),
transactions AS (SELECT * REPLACE (make_timestamp(epoch_us(created_ts)) AS created_ts) FROM bronze_transactions),
app_events AS (SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM bronze_app_events)
