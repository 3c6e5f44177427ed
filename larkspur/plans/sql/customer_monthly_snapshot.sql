WITH lines AS (
    SELECT *, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month FROM s_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt < DATE '2025-01-01'
),
months AS (
    SELECT sls_cust_id, min(month) AS first_month,
           unnest(generate_series(min(month), (SELECT max(month) FROM lines), INTERVAL 1 MONTH)) AS month
    FROM lines GROUP BY sls_cust_id
),
windows AS (
    SELECT m.sls_cust_id, CAST(m.month AS DATE) AS month, m.first_month,
           count(DISTINCT sls_ord_num) FILTER (l.month > m.month - INTERVAL 12 MONTH) AS orders,
           count(DISTINCT sls_prd_key) FILTER (l.month > m.month - INTERVAL 12 MONTH) AS products,
           CAST(coalesce(sum(sls_sales) FILTER (l.month > m.month - INTERVAL 12 MONTH), 0) AS BIGINT) AS sales,
           max(sls_order_dt) AS latest,
           bool_or(l.month = m.month) AS now,
           bool_or(l.month < m.month AND l.month >= m.month - INTERVAL 12 MONTH) AS lately,
           bool_or(l.month > m.month - INTERVAL 12 MONTH) AS within
    FROM months m JOIN lines l ON l.sls_cust_id = m.sls_cust_id AND l.month <= m.month
    GROUP BY ALL
)
SELECT sls_cust_id, month, orders, products, sales, CAST(last_day(month) - latest AS INTEGER),
       CASE WHEN month = first_month THEN 'new' WHEN now AND NOT lately THEN 'returned'
            WHEN within THEN 'active' ELSE 'inactive' END
FROM windows
