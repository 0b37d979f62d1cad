SELECT * FROM crm_cust_info
WHERE cst_id = (SELECT cst_id FROM records_per_customer WHERE cst_id IS NOT NULL
                ORDER BY row_count DESC, cst_id LIMIT 1)
