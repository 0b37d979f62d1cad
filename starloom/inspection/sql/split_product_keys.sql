SELECT prd_id, prd_key, translate(prd_key[:5], '-', '_') AS category_id,
       prd_key[7:] AS product_number
FROM crm_prd_info
