SELECT raw.* EXCLUDE (expected) REPLACE (
           ordered.day AS sls_order_dt, shipped.day AS sls_ship_dt, due.day AS sls_due_dt,
           if(sls_sales > 0 AND (expected IS NULL OR expected = sls_sales), sls_sales, expected)
               AS sls_sales,
           if(sls_price > 0, sls_price,
              trunc(sls_sales::DOUBLE / nullif(sls_quantity, 0)))::BIGINT AS sls_price)
FROM (SELECT *, sls_quantity::BIGINT * abs(sls_price::BIGINT) AS expected
      FROM crm_sales_details) AS raw
LEFT JOIN date_numbers AS ordered ON ordered.number = sls_order_dt
LEFT JOIN date_numbers AS shipped ON shipped.number = sls_ship_dt
LEFT JOIN date_numbers AS due ON due.number = sls_due_dt
