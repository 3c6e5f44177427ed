SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
       concat_ws(',',
           CASE WHEN sls_order_dt IS NOT NULL AND (length(CAST(sls_order_dt AS VARCHAR)) <> 8 OR try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NULL) THEN 'sls_order_dt' END,
           CASE WHEN sls_ship_dt IS NOT NULL AND (length(CAST(sls_ship_dt AS VARCHAR)) <> 8 OR try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NULL) THEN 'sls_ship_dt' END,
           CASE WHEN sls_due_dt IS NOT NULL AND (length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NULL) THEN 'sls_due_dt' END
       ) AS invalid_columns
FROM crm_sales_details
WHERE invalid_columns <> ''
