SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE (prd_cost >= 0) IS NOT TRUE
