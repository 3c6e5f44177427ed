SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM g_fact WHERE order_date IS NOT NULL GROUP BY 1
)
