SELECT file_name, received_at, line_no, line, target_table, reason
FROM e_checked WHERE is_latest AND reason IS NOT NULL
