SELECT r.sls_ord_num, r.sls_prd_key, r.sls_sales AS raw_sales, r.sls_quantity AS raw_quantity, r.sls_price AS raw_price,
       s.sls_sales AS sales, s.sls_price AS price
FROM (SELECT *, row_number() OVER () AS rn FROM crm_sales_details) r
JOIN (SELECT *, row_number() OVER () AS rn FROM s_sales) s USING (rn)
WHERE s.sls_sales IS DISTINCT FROM r.sls_sales OR s.sls_price IS DISTINCT FROM r.sls_price
