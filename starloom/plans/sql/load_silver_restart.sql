WITH impossible AS (
    SELECT number FROM date_numbers WHERE length(number::VARCHAR) = 8 AND day IS NULL
), steps AS (
    SELECT table_name, step, rows_written, step < 3 OR NOT EXISTS (FROM impossible) AS finished
    FROM raw_row_counts JOIN load_silver USING (table_name)
)
SELECT 1 AS run_no, table_name,
       CASE WHEN finished THEN 'loaded' WHEN step = 3 THEN 'failed' ELSE 'skipped' END AS status,
       if(finished, rows_written, 0) AS rows_stored
FROM steps
UNION ALL
SELECT 2, table_name, if(finished, 'kept', 'loaded'), rows_written FROM steps
