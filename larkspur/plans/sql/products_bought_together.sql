SELECT a.prd AS product_a, b.prd AS product_b, count(*) AS orders_together, any_value(a.n) AS orders_a, any_value(b.n) AS orders_b,
       count(*) / any_value(a.n) AS confidence_a_b, count(*) / any_value(b.n) AS confidence_b_a,
       count(*) * (SELECT count(DISTINCT sls_ord_num) FROM crm_sales_details) / (any_value(a.n) * any_value(b.n)) AS lift
FROM (SELECT DISTINCT sls_ord_num AS ord, sls_prd_key AS prd, count(DISTINCT sls_ord_num) OVER (PARTITION BY sls_prd_key) AS n FROM crm_sales_details) a
JOIN (SELECT DISTINCT sls_ord_num AS ord, sls_prd_key AS prd, count(DISTINCT sls_ord_num) OVER (PARTITION BY sls_prd_key) AS n FROM crm_sales_details) b
  ON a.ord = b.ord AND a.prd < b.prd
GROUP BY a.prd, b.prd
