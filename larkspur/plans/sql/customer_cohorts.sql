SELECT cohort_month, order_month,
       CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS INTEGER) AS months_since,
       count(DISTINCT customer_key) AS active_customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (
    SELECT customer_key, sales_amount, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_key)) AS DATE) AS cohort_month
    FROM g_fact WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY 1, 2
