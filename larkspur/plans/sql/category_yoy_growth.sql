SELECT category, order_year, current_sales, py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM (
    SELECT *, lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) AS py_sales
    FROM (
        SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
        FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL GROUP BY 1, 2
    )
)
