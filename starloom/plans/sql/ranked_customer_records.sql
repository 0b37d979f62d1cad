-- Raw records that have an id, numbered from the one that counts.
SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                    cst_lastname NULLS FIRST, cst_material_status NULLS FIRST,
                    cst_gender NULLS FIRST) AS flag
FROM crm_cust_info
WHERE cst_id IS NOT NULL
