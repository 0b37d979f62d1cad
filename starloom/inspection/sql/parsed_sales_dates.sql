SELECT sls_ord_num, sls_prd_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date,
       sls_due_dt AS due_date
FROM clean_sales
