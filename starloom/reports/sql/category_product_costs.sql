SELECT upper(rtrim(category_name, ' ')) AS category_name, count(*) AS products,
       sum(cost)::BIGINT AS total_cost, total_cost / products AS avg_cost
FROM dim_product
GROUP BY 1
