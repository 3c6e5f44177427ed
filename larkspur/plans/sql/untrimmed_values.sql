-- Raw text values with outer spaces.
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value, count(*) AS row_count FROM crm_cust_info WHERE cst_key <> trim(cst_key, ' ') GROUP BY cst_key
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value, count(*) AS row_count FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ') GROUP BY cst_firstname
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value, count(*) AS row_count FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ') GROUP BY cst_lastname
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, cst_material_status AS value, count(*) AS row_count FROM crm_cust_info WHERE cst_material_status <> trim(cst_material_status, ' ') GROUP BY cst_material_status
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value, count(*) AS row_count FROM crm_cust_info WHERE cst_gndr <> trim(cst_gndr, ' ') GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, prd_key AS value, count(*) AS row_count FROM crm_prd_info WHERE prd_key <> trim(prd_key, ' ') GROUP BY prd_key
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value, count(*) AS row_count FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ') GROUP BY prd_nm
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value, count(*) AS row_count FROM crm_prd_info WHERE prd_line <> trim(prd_line, ' ') GROUP BY prd_line
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, sls_ord_num AS value, count(*) AS row_count FROM crm_sales_details WHERE sls_ord_num <> trim(sls_ord_num, ' ') GROUP BY sls_ord_num
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, sls_prd_key AS value, count(*) AS row_count FROM crm_sales_details WHERE sls_prd_key <> trim(sls_prd_key, ' ') GROUP BY sls_prd_key
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, cid AS value, count(*) AS row_count FROM erp_cust_az12 WHERE cid <> trim(cid, ' ') GROUP BY cid
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value, count(*) AS row_count FROM erp_cust_az12 WHERE gen <> trim(gen, ' ') GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, cid AS value, count(*) AS row_count FROM erp_loc_a101 WHERE cid <> trim(cid, ' ') GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS value, count(*) AS row_count FROM erp_loc_a101 WHERE cntry <> trim(cntry, ' ') GROUP BY cntry
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, id AS value, count(*) AS row_count FROM erp_px_cat_g1v2 WHERE id <> trim(id, ' ') GROUP BY id
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value, count(*) AS row_count FROM erp_px_cat_g1v2 WHERE cat <> trim(cat, ' ') GROUP BY cat
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value, count(*) AS row_count FROM erp_px_cat_g1v2 WHERE subcat <> trim(subcat, ' ') GROUP BY subcat
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value, count(*) AS row_count FROM erp_px_cat_g1v2 WHERE maintenance <> trim(maintenance, ' ') GROUP BY maintenance
