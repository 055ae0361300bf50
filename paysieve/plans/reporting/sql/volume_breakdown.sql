-- uses: input_tables, clean_rows
SELECT concat_ws(',', CASE WHEN grouping(sender_country) = 0 THEN 'sender_country' END,
                      CASE WHEN grouping(receiver_country) = 0 THEN 'receiver_country' END,
                      CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS grouped_by,
       sender_country, receiver_country, channel,
       count(*) AS payments, count(*) FILTER (status = 'failed') AS failed_payments,
       coalesce(sum(amount) FILTER (status = 'succeeded'), 0) AS volume,
       count(DISTINCT sender_user_id) FILTER (status = 'succeeded') AS senders
FROM payment_pairs
GROUP BY CUBE (sender_country, receiver_country, channel)
