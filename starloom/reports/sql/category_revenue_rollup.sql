WITH nodes AS (
    SELECT (3 - grouping(category_name) - grouping(subcategory) - grouping(product_key))::INTEGER
               AS depth,
           category_name, subcategory, product_key, count(*) AS line_count,
           sum(sale_amt)::BIGINT AS revenue
    FROM labelled_star WHERE product_key IS NOT NULL
    GROUP BY ROLLUP (category_name, subcategory, product_key)
    HAVING count(*) > 0
)
SELECT *, if(depth > 0, revenue / nullif(sum(revenue) OVER siblings, 0), NULL) AS share_of_parent
FROM nodes
WINDOW siblings AS (
    PARTITION BY depth, if(depth > 1, category_name, NULL), if(depth > 2, subcategory, NULL))
