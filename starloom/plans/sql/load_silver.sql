WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_categories
)
SELECT table_name, raw_rows AS rows_read, count(cells) AS rows_written,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       coalesce(sum(len(list_filter(cells, lambda c: c = 'n/a'))), 0)::BIGINT AS unknown_cells,
       if(count(cells) > 0, TIMESTAMP '2025-01-01', NULL) AS load_time
FROM raw_row_counts LEFT JOIN cells AS stored USING (table_name)
GROUP BY table_name, raw_rows
