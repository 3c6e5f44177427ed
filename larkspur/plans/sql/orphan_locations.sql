SELECT cid, cntry FROM s_locations l WHERE NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_key = l.cid)
