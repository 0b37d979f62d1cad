WITH bad AS (
    SELECT source_table AS table_name, min(file_name) AS file_name
    FROM stream_extract_ingest WHERE rows_rejected > 10 GROUP BY source_table
), steps AS (
    SELECT *, min(if(file_name IS NULL, 7, step)) OVER () AS stop
    FROM raw_row_counts JOIN load_bronze USING (table_name) LEFT JOIN bad USING (table_name)
)
SELECT step, table_name,
       CASE WHEN step < stop THEN 'loaded' WHEN step = stop THEN 'failed' ELSE 'skipped' END
           AS status,
       if(step < stop, rows_loaded, raw_rows) AS rows_stored,
       if(step = stop, file_name, NULL) AS failed_file
FROM steps
