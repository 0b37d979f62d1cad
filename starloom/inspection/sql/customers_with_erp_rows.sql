SELECT c.* EXCLUDE (dwh_create_date), d.bdate, d.gen, l.cntry
FROM silver_customers AS c
LEFT JOIN silver_demographics AS d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
LEFT JOIN silver_locations AS l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
