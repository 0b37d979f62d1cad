SELECT source_table, file_name, line_text, reason, column_name
FROM checked_lines
WHERE reason IS NOT NULL
