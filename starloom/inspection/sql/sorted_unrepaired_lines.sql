SELECT sls_sales, sls_quantity, sls_price, sls_ord_num, sls_prd_key
FROM checked_sales
WHERE NOT adds_up
ORDER BY ALL NULLS FIRST
