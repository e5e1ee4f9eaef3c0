WITH appended AS (
    SELECT * FROM customer_rows
    UNION ALL SELECT * EXCLUDE (update_id) FROM customer_updates
),
merged AS (
    SELECT * FROM appended ANTI JOIN customer_updates USING (customer_id)
    UNION ALL
    SELECT * EXCLUDE (update_id)
    FROM customer_updates
    WHERE update_id IN (SELECT max(update_id) FROM customer_updates WHERE customer_id IS NOT NULL GROUP BY customer_id)
)
SELECT 1::BIGINT AS run_no, * FROM customer_rows
UNION ALL SELECT 2, * FROM appended
UNION ALL SELECT 3, * FROM merged
UNION ALL SELECT 4, * FROM customer_rows
