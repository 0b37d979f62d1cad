SELECT sales_order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sale_amt, quantity, price
FROM star
