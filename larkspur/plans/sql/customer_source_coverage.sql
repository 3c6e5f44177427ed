SELECT customer_number, bool_or(c) AS in_crm, CAST(sum(d) AS BIGINT) AS demographics_rows, CAST(sum(l) AS BIGINT) AS location_rows
FROM (
    SELECT cst_key AS customer_number, true AS c, 0 AS d, 0 AS l FROM s_customers
    UNION ALL SELECT cid, false, 1, 0 FROM s_demographics
    UNION ALL SELECT cid, false, 0, 1 FROM s_locations
) WHERE customer_number IS NOT NULL GROUP BY 1
