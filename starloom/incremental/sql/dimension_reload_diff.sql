WITH reloaded AS (
    SELECT c.*, cntry, bdate, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS new_gender
    FROM upsert_customers AS c
    LEFT JOIN silver_demographics AS d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    LEFT JOIN silver_locations AS l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY cst_id, cntry NULLS FIRST, new_gender, bdate NULLS FIRST)
                  AS new_key
    FROM reloaded
), compared AS (
    SELECT cst_id, customer_key AS old_key, new_key,
           concat_ws(',', if(customer_number IS DISTINCT FROM cst_key, 'customer_number', NULL),
               if(first_name IS DISTINCT FROM cst_firstname, 'first_name', NULL),
               if(last_name IS DISTINCT FROM cst_lastname, 'last_name', NULL),
               if(country IS DISTINCT FROM cntry, 'country', NULL),
               if(marital_status IS DISTINCT FROM cst_marital_status, 'marital_status', NULL),
               if(gender IS DISTINCT FROM new_gender, 'gender', NULL),
               if(birthdate IS DISTINCT FROM bdate, 'birthdate', NULL),
               if(create_date IS DISTINCT FROM cst_create_date, 'create_date', NULL)) AS differing
    FROM (FROM numbered QUALIFY new_key = min(new_key) OVER (PARTITION BY cst_id))
    LEFT JOIN (FROM dim_customers
               QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id))
           ON customer_id = cst_id
)
SELECT cst_id AS customer_id,
       CASE WHEN old_key IS NULL THEN 'added' WHEN differing <> '' THEN 'changed'
            WHEN old_key <> new_key THEN 'renumbered' END AS change_kind,
       old_key, new_key, if(old_key IS NULL, NULL, differing) AS changed_columns
FROM compared
WHERE change_kind IS NOT NULL
