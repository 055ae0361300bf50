-- uses: input_tables
WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'app_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM app_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS value_rows FROM cells),
declared AS (
    SELECT 'users' AS table_name, column_name FROM (DESCRIBE bronze_users)
    UNION ALL SELECT 'transactions', column_name FROM (DESCRIBE bronze_transactions)
    UNION ALL SELECT 'app_events', column_name FROM (DESCRIBE bronze_app_events)
)
SELECT table_name, column_name, count(value_rows) AS total_rows, count(value_rows) - count(value) AS null_rows,
       count(*) FILTER (value = '') AS empty_rows, count(DISTINCT value) AS distinct_values,
       coalesce(max(value_rows), 0) AS top_value_rows
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
