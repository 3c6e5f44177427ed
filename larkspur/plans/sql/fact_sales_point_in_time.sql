SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, p.prd_id, p.cat_id, p.prd_cost AS cost
FROM s_sales s LEFT JOIN s_products p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
