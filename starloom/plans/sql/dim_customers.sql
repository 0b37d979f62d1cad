SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST)
           AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM customers_with_erp_rows
) AS customers(customer_id, customer_number, first_name, last_name, country, marital_status,
               gender, birthdate, create_date)
