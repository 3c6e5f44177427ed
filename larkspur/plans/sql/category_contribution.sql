SELECT category, total_sales, overall_sales,
       CASE WHEN overall_sales = 0 OR total_sales IS NULL THEN '%'
            ELSE regexp_replace(regexp_replace(CAST(CAST(round(CAST(total_sales AS DECIMAL(38, 10)) * 100 / overall_sales, 2) AS DECIMAL(38, 2)) AS VARCHAR), '0+$', ''), '\.$', '') || '%' END AS percentage_of_total
FROM (
    SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
    FROM (
        SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key GROUP BY 1
    )
)
ORDER BY total_sales DESC NULLS LAST
