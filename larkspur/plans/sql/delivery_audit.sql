SELECT d.file_name, t.target_table, d.deliveries, d.first_received_at, d.last_received_at,
       CAST(coalesce(c.ok, 0) AS BIGINT) AS lines_accepted, CAST(coalesce(c.bad, 0) AS BIGINT) AS lines_rejected
FROM (SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at FROM extract_files GROUP BY file_name) d
LEFT JOIN (SELECT DISTINCT file_name, target_table FROM e_targeted) t USING (file_name)
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS ok, count(*) FILTER (WHERE reason IS NOT NULL) AS bad
           FROM e_checked WHERE is_latest GROUP BY file_name) c USING (file_name)
