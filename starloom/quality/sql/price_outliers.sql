SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_price, usual_price, group_lines
FROM clean_sales
JOIN (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product, year(sls_order_dt) AS order_year,
           count(*) AS group_lines,
           list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS usual_price
    FROM clean_sales WHERE sls_price > 0 GROUP BY product, order_year
) ON product = upper(rtrim(sls_prd_key, ' ')) AND order_year = year(sls_order_dt)
WHERE sls_price > 0 AND group_lines >= 10
  AND (sls_price > 3 * usual_price OR 3 * sls_price < usual_price)
