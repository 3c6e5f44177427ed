SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS row_count
FROM g_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*) FROM g_products GROUP BY product_number HAVING count(*) > 1
