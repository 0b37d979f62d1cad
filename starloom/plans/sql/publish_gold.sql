SELECT 'dim_customers' AS object_name, count(*) AS row_count,
       count(DISTINCT customer_key) AS customer_keys, NULL::BIGINT AS product_keys,
       0::BIGINT AS unmatched_rows
FROM dim_customers
UNION ALL
SELECT 'dim_product', count(*), NULL, count(DISTINCT product_key), 0 FROM dim_product
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
       count(*) FILTER (customer_key IS NULL OR product_key IS NULL)
FROM fact_sales
