SELECT row_number() OVER (ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST,
                                   sls_price NULLS FIRST) AS sort_position, *
FROM (SELECT sls_sales, sls_quantity, sls_price FROM checked_sales WHERE NOT adds_up GROUP BY ALL)
