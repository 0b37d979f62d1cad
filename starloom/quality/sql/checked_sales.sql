-- Clean sales lines with what is sound about each.
SELECT *,
       coalesce(sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price, false)
           AS adds_up,
       coalesce(upper(rtrim(sls_prd_key, ' ')) IN (
           SELECT upper(rtrim(prd_key, ' ')) FROM current_product_versions), false) AS has_product,
       coalesce(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), false) AS has_customer
FROM clean_sales
