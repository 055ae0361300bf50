WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY created_ts DESC NULLS LAST, sender_user_id NULLS LAST, receiver_user_id NULLS LAST,
                 amount NULLS LAST, currency NULLS LAST, status NULLS LAST, channel NULLS LAST
    ) AS recency
    FROM {namespace}.bronze_transactions
    WHERE transaction_id IS NOT NULL
),
payments AS (
    SELECT * EXCEPT (recency)
    FROM versions
    WHERE recency = 1 AND amount > 0 AND amount <= {max_amount} AND currency IS NOT NULL AND status IS NOT NULL
)
SELECT payments.*
FROM payments
JOIN {namespace}.silver_users sender ON sender.user_id = sender_user_id AND sender.signup_ts <= created_ts
JOIN {namespace}.silver_users receiver ON receiver.user_id = receiver_user_id AND receiver.signup_ts <= created_ts
