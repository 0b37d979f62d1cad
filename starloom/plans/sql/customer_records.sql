-- Loaded records (with their flag) and feed records (with their update_id), cleaned one by one.
SELECT cst_id, cst_key, trim(COLUMNS('name$'), ' '),
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_material_status, ' '))], 'n/a')
           AS cst_marital_status,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gender, ' '))], 'n/a') AS cst_gndr,
       cst_create_date, update_id, flag
FROM (FROM ranked_customer_records UNION ALL BY NAME SELECT DISTINCT * FROM crm_cust_updates)
WHERE cst_id IS NOT NULL
