SELECT file_name, received_at, line_no, sls_ord_num, order_date,
       CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS days_late
FROM (
    SELECT *, CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                   THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
    FROM e_sales_rows WHERE is_latest
)
WHERE order_date IS NOT NULL AND CAST(received_at AS DATE) - order_date > 30
