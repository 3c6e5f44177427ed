-- Distinct raw values of the coded columns.
SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, cst_material_status AS value, count(*) AS row_count FROM crm_cust_info GROUP BY cst_material_status
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value, count(*) AS row_count FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value, count(*) AS row_count FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value, count(*) AS row_count FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS value, count(*) AS row_count FROM erp_loc_a101 GROUP BY cntry
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value, count(*) AS row_count FROM erp_px_cat_g1v2 GROUP BY cat
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value, count(*) AS row_count FROM erp_px_cat_g1v2 GROUP BY subcat
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value, count(*) AS row_count FROM erp_px_cat_g1v2 GROUP BY maintenance
