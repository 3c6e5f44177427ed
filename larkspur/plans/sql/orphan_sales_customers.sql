SELECT * FROM s_sales s WHERE NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = s.sls_cust_id)
