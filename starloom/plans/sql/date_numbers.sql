-- Every number in the date columns of the sales, with the day that it stands for, if any.
SELECT number, if(number BETWEEN 10000000 AND 99999999,
                  try_cast(format('{}-{:02d}-{:02d}', number // 10000, number // 100 % 100,
                                  number % 100) AS DATE), NULL) AS day
FROM (SELECT DISTINCT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS number
      FROM crm_sales_details)
