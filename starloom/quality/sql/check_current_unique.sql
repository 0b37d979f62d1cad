SELECT min(product_number) AS prd_key, count(*) AS row_count
FROM dim_product
GROUP BY upper(rtrim(product_number, ' '))
HAVING row_count > 1
