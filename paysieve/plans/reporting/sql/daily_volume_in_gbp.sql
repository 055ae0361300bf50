-- uses: input_tables, clean_rows
WITH rated AS (
    SELECT created_ts::DATE AS day, amount,
           CASE WHEN currency = 'GBP' THEN 1 ELSE (
               SELECT arg_max(gbp_per_unit, rate_date) FROM fx_rates r
               WHERE r.currency = p.currency AND rate_date <= created_ts::DATE AND gbp_per_unit IS NOT NULL
           ) END AS rate
    FROM silver_successes p
)
SELECT day, count(*) AS payments, count(*) - count(rate) AS unconverted,
       coalesce(sum(amount * rate), 0)::DOUBLE AS volume_gbp
FROM rated
GROUP BY day
