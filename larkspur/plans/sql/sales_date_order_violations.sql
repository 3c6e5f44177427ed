SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM s_sales
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
   OR coalesce(sls_ship_dt > sls_due_dt, false)
