SELECT try_cast(fields[1] AS BIGINT) AS cst_id,
       fields[2] AS cst_key,
       fields[3] AS cst_firstname,
       fields[4] AS cst_lastname,
       fields[5] AS cst_material_status,
       fields[6] AS cst_gender,
       try_cast(fields[7] AS DATE) AS cst_create_date
FROM checked_lines
WHERE source_table = 'crm_cust_info' AND reason IS NULL
