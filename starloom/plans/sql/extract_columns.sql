-- The columns that the fields of each table's extracts bind to.
SELECT source_table, step, len(layout) AS width, generate_subscripts(layout, 1) AS place,
       split_part(unnest(layout), ' ', 1) AS column_name,
       split_part(unnest(layout), ' ', 2) AS data_type
FROM (VALUES
    (1, 'crm_cust_info', ['cst_id bigint', 'cst_key string', 'cst_firstname string',
        'cst_lastname string', 'cst_material_status string', 'cst_gender string',
        'cst_create_date date']),
    (2, 'crm_prd_info', ['prd_id bigint', 'prd_key string', 'prd_nm string', 'prd_cost int',
        'prd_line string', 'prd_start_dt timestamp_ntz', 'prd_end_dt timestamp_ntz']),
    (3, 'crm_sales_details', ['sls_ord_num string', 'sls_prd_key string', 'sls_cust_id bigint',
        'sls_order_dt int', 'sls_ship_dt int', 'sls_due_dt int', 'sls_sales int',
        'sls_quantity int', 'sls_price int']),
    (4, 'erp_cust_az12', ['cid string', 'bdate date', 'gen string']),
    (5, 'erp_loc_a101', ['cid string', 'cntry string']),
    (6, 'erp_px_cat_g1v2', ['id string', 'cat string', 'subcat string', 'maintenance string'])
) AS layouts(step, source_table, layout)
