SELECT p.category, p.subcategory, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(*) AS order_lines
FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3
