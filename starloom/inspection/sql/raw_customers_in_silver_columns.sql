SELECT * RENAME (cst_material_status AS cst_marital_status, cst_gender AS cst_gndr),
       TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_cust_info
