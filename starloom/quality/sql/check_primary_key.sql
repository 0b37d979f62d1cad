SELECT DISTINCT cst_id, count(*) OVER (PARTITION BY cst_id) AS pk_count
FROM crm_cust_info
QUALIFY cst_id IS NULL OR pk_count > 1
