SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS total_customers, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM g_fact f LEFT JOIN g_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
