SELECT sales_order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sale_amt, quantity, price, year(order_date)::INTEGER AS order_year,
       customer_id, country, marital_status, gender, birthdate,
       product_number, product_name, category_name, subcategory, product_line, cost
FROM star
