SELECT prd_id, prd_key[:5] AS prefix, prd_key[6:6] AS separator, prd_key[7:] AS remainder
FROM crm_prd_info
