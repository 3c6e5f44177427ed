SELECT category, product_key, product_name, total_sales, sales_rank FROM (
    SELECT p.category, t.product_key, p.product_name, t.total_sales,
           CAST(rank() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC) AS INTEGER) AS sales_rank
    FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM g_fact
          WHERE product_key IS NOT NULL GROUP BY 1) t
    JOIN g_products p ON t.product_key = p.product_key
    WHERE t.total_sales IS NOT NULL
) WHERE sales_rank <= 5
