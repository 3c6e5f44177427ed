SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
       count(*) AS sales_rows,
       count(*) * greatest(1, coalesce(max(p.n), 0)) * greatest(1, coalesce(max(c.n), 0)) AS fact_rows
FROM s_sales s
LEFT JOIN (SELECT product_number, count(*) AS n FROM g_products GROUP BY 1) p ON s.sls_prd_key = p.product_number
LEFT JOIN (SELECT customer_id, count(*) AS n FROM g_customers GROUP BY 1) c ON s.sls_cust_id = c.customer_id
GROUP BY 1, 2, 3
HAVING count(*) * greatest(1, coalesce(max(p.n), 0)) * greatest(1, coalesce(max(c.n), 0)) > count(*)
