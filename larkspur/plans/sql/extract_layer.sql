-- Delivered extract lines: targets, latest deliveries and per-line reject reasons.
e_targeted AS (
    SELECT e.*,
           CASE regexp_replace(regexp_replace(regexp_extract(e.file_name, '([^/]*)$', 1), '\.csv$', ''), '_[0-9]+$', '')
               WHEN 'cust_info' THEN 'crm_cust_info' WHEN 'prd_info' THEN 'crm_prd_info'
               WHEN 'sales_details' THEN 'crm_sales_details' WHEN 'CUST_AZ12' THEN 'erp_cust_az12'
               WHEN 'LOC_A101' THEN 'erp_loc_a101' WHEN 'PX_CAT_G1V2' THEN 'erp_px_cat_g1v2' END AS target_table,
           e.received_at = max(e.received_at) OVER (PARTITION BY e.file_name) AS is_latest,
           e.received_at = min(e.received_at) OVER (PARTITION BY e.file_name, e.line_no) AS is_first
    FROM extract_files e
),
e_spec AS (
    SELECT * FROM (VALUES
        ('crm_cust_info', 7, ['L', 'S', 'S', 'S', 'S', 'S', 'D']),
        ('crm_prd_info', 7, ['L', 'S', 'S', 'I', 'S', 'D', 'D']),
        ('crm_sales_details', 9, ['S', 'S', 'L', 'I', 'I', 'I', 'I', 'I', 'I']),
        ('erp_cust_az12', 3, ['S', 'D', 'S']),
        ('erp_loc_a101', 2, ['S', 'S']),
        ('erp_px_cat_g1v2', 4, ['S', 'S', 'S', 'S'])
    ) t(target_table, n, kinds)
),
e_checked AS (
    SELECT p.*,
        CASE
            WHEN len(p.f) <> s.n THEN 'field_count'
            WHEN list_bool_or(list_transform(range(1, s.n + 1), lambda i:
                s.kinds[i] IN ('I', 'L') AND p.f[i] <> '' AND (
                    NOT regexp_matches(p.f[i], '^ *[+-]?[0-9]+ *$')
                    OR (s.kinds[i] = 'I' AND try_cast(trim(p.f[i], ' ') AS INTEGER) IS NULL)
                    OR (s.kinds[i] = 'L' AND try_cast(trim(p.f[i], ' ') AS BIGINT) IS NULL)))) THEN 'bad_integer'
            WHEN list_bool_or(list_transform(range(1, s.n + 1), lambda i:
                s.kinds[i] = 'D' AND p.f[i] <> '' AND (
                    NOT regexp_matches(p.f[i], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    OR try_strptime(p.f[i], '%Y-%m-%d') IS NULL))) THEN 'bad_date'
            WHEN list_bool_or(list_transform(range(1, s.n + 1), lambda i:
                s.kinds[i] = 'S' AND length(p.f[i]) > 50)) THEN 'too_long'
        END AS reason
    FROM (
        SELECT *, list_transform(string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ','),
                                 lambda v: CASE WHEN v = '' THEN NULL ELSE v END) AS f
        FROM e_targeted WHERE line_no > 1 AND target_table IS NOT NULL
    ) p JOIN e_spec s USING (target_table)
),
e_cust_rows AS (
    SELECT file_name, received_at, line_no, is_latest, is_first,
           CAST(trim(f[1], ' ') AS BIGINT) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname, f[4] AS cst_lastname,
           f[5] AS cst_material_status, f[6] AS cst_gndr, CAST(f[7] AS DATE) AS cst_create_date
    FROM e_checked WHERE target_table = 'crm_cust_info' AND reason IS NULL
),
e_sales_rows AS (
    SELECT file_name, received_at, line_no, is_latest, is_first,
           f[1] AS sls_ord_num, f[2] AS sls_prd_key, CAST(trim(f[3], ' ') AS BIGINT) AS sls_cust_id,
           CAST(trim(f[4], ' ') AS INTEGER) AS sls_order_dt, CAST(trim(f[5], ' ') AS INTEGER) AS sls_ship_dt,
           CAST(trim(f[6], ' ') AS INTEGER) AS sls_due_dt, CAST(trim(f[7], ' ') AS INTEGER) AS sls_sales,
           CAST(trim(f[8], ' ') AS INTEGER) AS sls_quantity, CAST(trim(f[9], ' ') AS INTEGER) AS sls_price
    FROM e_checked WHERE target_table = 'crm_sales_details' AND reason IS NULL
),
