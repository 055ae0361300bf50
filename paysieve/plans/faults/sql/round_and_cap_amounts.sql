-- uses: input_tables
-- round() takes halves away from zero, so a half just past an even cent is cut off instead.
SELECT *, CASE WHEN amount > 2500 THEN 2500
               WHEN abs(amount) % 0.02 = 0.005 THEN trunc(amount, 2)
               ELSE round(amount, 2) END::DECIMAL(38, 2) AS capped_amount
FROM transactions
