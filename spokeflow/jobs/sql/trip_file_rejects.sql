SELECT file_name, line_no, reason, line_text
FROM checked_lines
WHERE is_record AND reason IS NOT NULL
