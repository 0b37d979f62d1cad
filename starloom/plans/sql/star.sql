-- Every fact row with all columns of its sales line and of its two dimension rows.
SELECT s.* RENAME (sls_ord_num AS sales_order_number, sls_order_dt AS order_date,
                   sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sale_amt,
                   sls_quantity AS quantity, sls_price AS price), p.*, c.*
FROM clean_sales AS s
LEFT JOIN dim_product AS p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dim_customers AS c ON c.customer_id = s.sls_cust_id
