SELECT sales_order_number, product_number, product_key, customer_id, customer_key FROM star
