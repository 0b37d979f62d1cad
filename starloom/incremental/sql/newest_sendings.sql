-- The raw feed lines that count: each order's last sending, and all lines without an order.
FROM (SELECT DISTINCT * FROM crm_sales_updates)
QUALIFY sls_ord_num IS NULL
     OR received_at = max(received_at) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
