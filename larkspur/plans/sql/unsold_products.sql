SELECT product_key, product_number, product_name, category FROM g_products p
WHERE NOT EXISTS (SELECT 1 FROM s_sales s WHERE s.sls_prd_key = p.product_number)
