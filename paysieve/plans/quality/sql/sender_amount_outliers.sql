-- uses: input_tables, clean_rows
WITH medians AS (
    SELECT sender_user_id, currency, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM clean_payments
    GROUP BY sender_user_id, currency
    HAVING count(*) >= 5
)
SELECT transaction_id, sender_user_id, currency, amount, median_amount
FROM clean_payments JOIN medians USING (sender_user_id, currency)
WHERE amount > 10 * median_amount
