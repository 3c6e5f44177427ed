SELECT 'customers' AS entity, (SELECT count(*) FROM crm_cust_info) AS bronze_rows,
       (SELECT count(*) FROM s_customers) AS silver_rows, (SELECT count(*) FROM g_customers) AS gold_rows,
       CAST(NULL AS BIGINT) AS bronze_amount, CAST(NULL AS BIGINT) AS silver_amount, CAST(NULL AS BIGINT) AS gold_amount
UNION ALL
SELECT 'products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM s_products),
       (SELECT count(*) FROM g_products), NULL, NULL, NULL
UNION ALL
SELECT 'sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM s_sales),
       (SELECT count(*) FROM g_fact),
       (SELECT CAST(sum(sls_sales) AS BIGINT) FROM crm_sales_details),
       (SELECT CAST(sum(sls_sales) AS BIGINT) FROM s_sales),
       (SELECT CAST(sum(sales_amount) AS BIGINT) FROM g_fact)
