SELECT fields[1] AS cid,
       try_cast(fields[2] AS DATE) AS bdate,
       fields[3] AS gen
FROM checked_lines
WHERE source_table = 'erp_cust_az12' AND reason IS NULL
