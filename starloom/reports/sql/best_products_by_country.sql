SELECT country, order_year,
       (row_number() OVER (PARTITION BY country, order_year
                           ORDER BY sum(sale_amt) DESC, product_key))::INTEGER AS place,
       product_key, product_number, product_name, sum(sale_amt)::BIGINT AS revenue
FROM labelled_star
WHERE product_key IS NOT NULL AND customer_key IS NOT NULL AND order_date IS NOT NULL
GROUP BY country, order_year, product_key, product_number, product_name
QUALIFY place <= 10
