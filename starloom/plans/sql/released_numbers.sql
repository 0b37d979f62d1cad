SELECT upper(rtrim(cst_key, ' ')) AS number
FROM crm_cust_info SEMI JOIN lapsed_customers USING (cst_id)
WHERE cst_key IS NOT NULL
EXCEPT
SELECT upper(rtrim(cst_key, ' '))
FROM crm_cust_info ANTI JOIN lapsed_customers USING (cst_id)
WHERE cst_id IS NOT NULL
