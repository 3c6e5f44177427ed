SELECT customer_key, customer_id, customer_number, create_date FROM g_customers c
WHERE NOT EXISTS (SELECT 1 FROM g_fact f WHERE f.customer_key = c.customer_key)
