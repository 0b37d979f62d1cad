SELECT cst_id AS customer_id,
       row_number() OVER (ORDER BY first_received_at NULLS FIRST, cst_id) AS customer_key,
       first_received_at
FROM (
    SELECT cst_id, if(count(*) = count(received_at), min(received_at), NULL) AS first_received_at
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_updates)
    WHERE cst_id IS NOT NULL
    GROUP BY cst_id
)
