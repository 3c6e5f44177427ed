SELECT s.target_table AS table_name,
       CAST(coalesce(f.files, 0) AS BIGINT) AS files,
       CAST(coalesce(c.rows_loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(c.rows_rejected, 0) AS BIGINT) AS rows_rejected
FROM e_spec s
LEFT JOIN (SELECT target_table, count(DISTINCT file_name) AS files FROM e_targeted
           WHERE is_latest AND target_table IS NOT NULL GROUP BY 1) f USING (target_table)
LEFT JOIN (SELECT target_table, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
           FROM e_checked WHERE is_latest GROUP BY 1) c USING (target_table)
