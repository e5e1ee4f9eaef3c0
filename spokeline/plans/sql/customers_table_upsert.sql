SELECT customer_id, first_name, last_name, email
FROM customer_rows ANTI JOIN customer_updates USING (customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, email
FROM customer_updates
WHERE update_id IN (SELECT max(update_id) FROM customer_updates WHERE customer_id IS NOT NULL GROUP BY customer_id)
