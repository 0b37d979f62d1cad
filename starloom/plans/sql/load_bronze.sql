SELECT source_table AS table_name, count(file_name) AS files,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
       coalesce(sum(null_cells), 0)::BIGINT AS null_cells
FROM (SELECT DISTINCT source_table FROM extract_columns)
LEFT JOIN (SELECT DISTINCT source_table, file_name FROM extract_lines) USING (source_table)
LEFT JOIN stream_extract_ingest USING (source_table, file_name)
GROUP BY source_table
