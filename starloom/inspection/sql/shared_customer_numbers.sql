SELECT *
FROM (SELECT upper(rtrim(cst_key, ' ')) AS customer_number, count(DISTINCT cst_id) AS ids
      FROM crm_cust_info GROUP BY customer_number)
WHERE ids > 1 OR customer_number IS NULL
