SELECT COLUMNS('^sls_'),
       concat_ws(',', if(sls_order_dt IS NULL, 'no_order_date', NULL),
                      if(least(sls_ship_dt, sls_due_dt) < sls_order_dt, 'date_order', NULL),
                      if(adds_up, NULL, 'measures'),
                      if(has_product, NULL, 'no_product'),
                      if(has_customer, NULL, 'no_customer')) AS reasons
FROM checked_sales
WHERE reasons <> ''
