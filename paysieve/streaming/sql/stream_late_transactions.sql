-- uses: feeds
WITH marked AS (
    SELECT *, (SELECT max(created_ts) - INTERVAL 2 HOUR FROM payment_deliveries earlier
               WHERE earlier.arrived_ts < d.day AND earlier.created_ts <= earlier.arrived_ts) AS watermark_ts
    FROM (SELECT *, arrived_ts::DATE AS day FROM payment_deliveries) d
)
SELECT delivery_id, transaction_id, created_ts, watermark_ts,
       CASE WHEN created_ts IS NULL THEN 'undated'
            WHEN created_ts > arrived_ts THEN 'ahead'
            WHEN created_ts < watermark_ts THEN 'late' END AS flag
FROM marked
WHERE flag IS NOT NULL
