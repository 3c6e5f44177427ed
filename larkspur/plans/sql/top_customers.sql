SELECT customer_key, customer_number, total_sales, sales_rank FROM (
    SELECT t.customer_key, c.customer_number, t.total_sales,
           CAST(rank() OVER (ORDER BY t.total_sales DESC) AS INTEGER) AS sales_rank
    FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM g_fact
          WHERE customer_key IS NOT NULL GROUP BY 1) t
    LEFT JOIN g_customers c ON t.customer_key = c.customer_key
    WHERE t.total_sales IS NOT NULL
) WHERE sales_rank <= 100
