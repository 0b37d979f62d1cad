SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, prd_id,
       prd_cost AS unit_cost, sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line FROM clean_sales)
LEFT JOIN silver_products
       ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
      AND prd_start_dt <= sls_order_dt AND sls_order_dt <= coalesce(prd_end_dt, DATE 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC) = 1
