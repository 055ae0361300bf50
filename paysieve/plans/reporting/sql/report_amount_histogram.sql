-- uses: input_tables
WITH capped AS (
    SELECT least(amount, 500) AS x FROM transactions WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000
),
span AS (
    SELECT coalesce(min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END, 0) AS lo,
           coalesce(max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END, 1) AS hi
    FROM capped
),
bins AS (SELECT unnest(range(40))::INT AS bin, lo, hi FROM span)
SELECT bin, lo + bin * (hi - lo) / 40 AS bin_lo, lo + (bin + 1) * (hi - lo) / 40 AS bin_hi,
       (SELECT count(*) FROM capped
        WHERE 40 * (x - lo) >= bin * (hi - lo) AND (40 * (x - lo) < (bin + 1) * (hi - lo) OR bin = 39)) AS n
FROM bins
