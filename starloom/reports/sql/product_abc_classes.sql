SELECT product_key, revenue, place, up_to / whole AS cumulative_share,
       CASE WHEN (up_to - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (up_to - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS up_to,
           sum(revenue) OVER () AS whole
    FROM (SELECT product_key, sum(sale_amt)::BIGINT AS revenue FROM labelled_star
          WHERE product_key IS NOT NULL GROUP BY product_key HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
