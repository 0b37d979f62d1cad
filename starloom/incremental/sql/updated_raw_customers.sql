-- The raw record that counts for each customer, from the loaded table or the feed.
SELECT COLUMNS('^cst_')
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_updates)
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, update_id DESC NULLS LAST, cst_key NULLS FIRST,
             cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_material_status NULLS FIRST,
             cst_gender NULLS FIRST) = 1
