SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_cost,
       lag(prd_cost) OVER w AS prev_cost,
       CAST(prd_cost - lag(prd_cost) OVER w AS INTEGER) AS cost_change
FROM s_products
WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id)
