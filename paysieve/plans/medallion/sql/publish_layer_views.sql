-- uses: input_tables, clean_rows
WITH views(view_name, column_names, row_count) AS (
    SELECT 'silver_users', 'user_id,signup_ts,country,kyc_status,device_os,is_deleted,deleted_ts', count(*)
    FROM users WHERE user_id IS NOT NULL AND signup_ts IS NOT NULL
    UNION ALL
    SELECT 'silver_transactions',
           'transaction_id,created_ts,sender_user_id,receiver_user_id,amount,currency,status,channel', count(*)
    FROM silver_payments
    UNION ALL
    SELECT 'silver_app_events', 'event_id,event_ts,user_id,event_type,session_id,page,button_id,platform', count(*)
    FROM silver_events
    UNION ALL SELECT 'gold_total_volume_transacted', 'total_volume_transacted', 1
    UNION ALL SELECT 'gold_daily_active_users', 'day,dau', count(DISTINCT event_ts::DATE) FROM silver_events
    UNION ALL SELECT 'gold_avg_transaction_size_per_user', 'avg_transaction_size_per_user', 1
)
SELECT view_name, true AS qualified, column_names, row_count FROM views
UNION ALL
SELECT view_name, false, column_names, row_count FROM views WHERE view_name LIKE 'gold%'
