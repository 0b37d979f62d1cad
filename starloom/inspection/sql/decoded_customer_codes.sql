SELECT cst_id, cst_material_status, cst_gender,
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_material_status, ' '))], 'n/a')
           AS marital_status,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gender, ' '))], 'n/a') AS gender
FROM crm_cust_info
