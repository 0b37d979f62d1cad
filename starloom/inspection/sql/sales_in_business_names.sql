FROM (SELECT * EXCLUDE (sls_prd_key, sls_cust_id) FROM clean_sales)
    AS sales(sales_order_number, order_date, shipping_date, due_date, sale_amt, quantity, price)
