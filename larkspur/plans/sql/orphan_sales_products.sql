SELECT * FROM s_sales s WHERE NOT EXISTS (SELECT 1 FROM s_products p WHERE p.prd_key = s.sls_prd_key)
