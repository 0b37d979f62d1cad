SELECT sls_order_dt, count(*) AS row_count, day AS order_date
FROM crm_sales_details LEFT JOIN date_numbers ON number = sls_order_dt
GROUP BY ALL
