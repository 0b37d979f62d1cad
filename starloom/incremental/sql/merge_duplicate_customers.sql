WITH members AS (
    SELECT *, row_number() OVER (
               PARTITION BY master_id ORDER BY cst_create_date DESC NULLS LAST, cst_id) AS place
    FROM silver_customers JOIN customer_identity_groups ON customer_id = cst_id
), ranked AS (
    SELECT master_id, list(COLUMNS('^cst_(?:key|.*name|marital_status|gndr)$') ORDER BY place),
           max(cst_create_date) AS created, count(*) AS accounts
    FROM members
    GROUP BY master_id
), bought AS (
    SELECT master_id, count(*) AS lines, count_if(customer_id <> master_id) AS moved,
           sum(sls_sales) AS amount
    FROM clean_sales JOIN members ON customer_id = sls_cust_id
    GROUP BY master_id
)
SELECT master_id AS cst_id,
       coalesce([v FOR v IN cst_key IF trim(v, ' ') <> '' AND v <> 'n/a'][1],
                cst_key[1]) AS cst_key,
       coalesce([v FOR v IN cst_firstname IF trim(v, ' ') <> '' AND v <> 'n/a'][1],
                cst_firstname[1]) AS cst_firstname,
       coalesce([v FOR v IN cst_lastname IF trim(v, ' ') <> '' AND v <> 'n/a'][1],
                cst_lastname[1]) AS cst_lastname,
       coalesce([v FOR v IN cst_marital_status IF trim(v, ' ') <> '' AND v <> 'n/a'][1],
                cst_marital_status[1]) AS cst_marital_status,
       coalesce([v FOR v IN cst_gndr IF trim(v, ' ') <> '' AND v <> 'n/a'][1],
                cst_gndr[1]) AS cst_gndr,
       created AS cst_create_date, accounts, coalesce(lines, 0) AS line_count,
       coalesce(moved, 0)::BIGINT AS moved_lines, coalesce(amount, 0)::BIGINT AS revenue
FROM ranked LEFT JOIN bought USING (master_id)
