SELECT country, category_name, order_year, count(*) AS line_count,
       count(DISTINCT sales_order_number) AS orders, sum(quantity)::BIGINT AS quantity,
       sum(sale_amt)::BIGINT AS revenue
FROM labelled_star
GROUP BY ALL
