SELECT customer_key, total_spending, first_order, last_order, lifespan,
       CASE WHEN lifespan > 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan > 12 AND total_spending < 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
FROM (
    SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_spending, min(order_date) AS first_order,
           max(order_date) AS last_order,
           CAST(12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS INTEGER) AS lifespan
    FROM g_fact GROUP BY customer_key
)
