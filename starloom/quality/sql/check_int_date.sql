SELECT sls_ord_num, sls_prd_key, column_name, nullif(number, 0) AS raw_value,
       CASE WHEN number <= 0 THEN 'not_positive'
            WHEN length(number::VARCHAR) <> 8 THEN 'length'
            ELSE 'no_such_day' END AS reason
FROM (UNPIVOT crm_sales_details ON sls_order_dt, sls_ship_dt, sls_due_dt
      INTO NAME column_name VALUE number)
JOIN date_numbers USING (number)
WHERE day IS NULL
