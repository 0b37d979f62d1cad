WITH cells AS (
    SELECT 'crm_cust_info' AS source_table, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_px_cat_g1v2
), valued AS (
    SELECT source_table, column_name, data_type = 'string' AS is_text,
           r.cells IS NOT NULL AS is_row, r.cells[place] AS value,
           if(data_type LIKE '%int', try_cast(value AS BIGINT), NULL) AS number,
           if(data_type = 'timestamp_ntz', value[:19], value) AS shown
    FROM extract_columns LEFT JOIN cells AS r USING (source_table)
)
SELECT source_table AS table_name, column_name, count(*) FILTER (is_row) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       coalesce(min(number)::VARCHAR, min(shown)) AS min_value,
       coalesce(max(number)::VARCHAR, max(shown)) AS max_value,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length,
       if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count
FROM valued
GROUP BY source_table, column_name, is_text
