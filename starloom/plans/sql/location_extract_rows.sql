SELECT fields[1] AS cid,
       fields[2] AS cntry
FROM checked_lines
WHERE source_table = 'erp_loc_a101' AND reason IS NULL
