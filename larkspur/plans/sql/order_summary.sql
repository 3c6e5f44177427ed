SELECT sls_ord_num AS order_number, count(*) AS line_count, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, min(sls_order_dt) AS first_order_date,
       count(DISTINCT sls_cust_id) AS customer_count
FROM s_sales GROUP BY 1
