-- Loaded lines and the feed lines that count, and whether each is left after the merge.
SELECT *, NOT EXISTS (
           FROM newest_sendings AS sent
           WHERE upper(rtrim(sent.sls_ord_num, ' ')) = upper(rtrim(loaded.sls_ord_num, ' '))
       ) AS stays
FROM crm_sales_details AS loaded
UNION ALL BY NAME
SELECT *, true AS stays FROM newest_sendings
