-- uses: csv_records
WITH times AS (
    SELECT entity, file_name, CASE WHEN line_no > 1 AND line <> '' THEN split_part(line, ',', 2) END AS piece,
           CASE WHEN regexp_full_match(
                    piece, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast(piece AS TIMESTAMPTZ))) END AS ts
    FROM csv_lines
)
SELECT entity AS table_name, file_name, count(piece) AS records, count(*) FILTER (piece = '') AS missing_times,
       count(*) FILTER (piece <> '' AND ts IS NULL) AS bad_times,
       count(*) FILTER (strftime(ts, '%Y-%m') <> '2026-01') AS outside_month, min(ts) AS first_ts, max(ts) AS last_ts
FROM times
GROUP BY ALL
