SELECT source_table, file_name,
       count(*) FILTER (reason IS NULL) AS rows_loaded,
       count(reason) AS rows_rejected,
       sum(if(reason IS NULL, len(fields) - list_count(fields), 0))::BIGINT AS null_cells
FROM checked_lines
GROUP BY ALL
