WITH lines AS (
    SELECT row_number() OVER () AS line, * FROM s_sales
    WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
),
costed AS (
    SELECT l.*, p.cat_id, p.prd_cost, year(l.sls_order_dt) AS y
    FROM lines l JOIN s_products p ON p.prd_key = l.sls_prd_key
    QUALIFY row_number() OVER (
        PARTITION BY l.line
        ORDER BY coalesce(p.prd_start_dt <= l.sls_order_dt, true) DESC,
                 CASE WHEN p.prd_start_dt <= l.sls_order_dt THEN p.prd_start_dt END DESC NULLS LAST,
                 p.prd_start_dt NULLS FIRST, p.prd_id DESC, p.prd_cost DESC) = 1
),
yearly AS (
    SELECT sls_prd_key, cat_id, y, sum(sls_quantity) AS q, sum(sls_sales) AS s, sum(sls_quantity * prd_cost) AS c
    FROM costed GROUP BY ALL
),
both_years AS (
    SELECT coalesce(n.cat_id, o.cat_id) AS cat_id, coalesce(n.y, o.y + 1) AS y,
           coalesce(n.q, 0) AS q, coalesce(n.s, 0) AS s, coalesce(n.c, 0) AS c,
           coalesce(o.q, 0) AS q0, coalesce(o.s, 0) AS s0, coalesce(o.c, 0) AS c0
    FROM yearly n FULL JOIN yearly o
      ON o.sls_prd_key = n.sls_prd_key AND o.cat_id IS NOT DISTINCT FROM n.cat_id AND o.y + 1 = n.y
)
SELECT cat_id, CAST(y AS INTEGER), CAST(sum(s - c) AS BIGINT), CAST(sum(s0 - c0) AS BIGINT),
       round(sum(CASE WHEN q > 0 AND q0 > 0 THEN (q - q0) * (s0 - c0) / q0 ELSE 0 END), 6),
       round(sum(CASE WHEN q > 0 AND q0 > 0 THEN s - q * s0 / q0 ELSE 0 END), 6),
       round(sum(CASE WHEN q > 0 AND q0 > 0 THEN q * c0 / q0 - c ELSE 0 END), 6),
       round(sum(CASE WHEN q > 0 AND q0 > 0 THEN 0 ELSE (s - c) - (s0 - c0) END), 6)
FROM both_years
WHERE y > (SELECT min(y) FROM yearly) AND y <= (SELECT max(y) FROM yearly)
GROUP BY cat_id, y
