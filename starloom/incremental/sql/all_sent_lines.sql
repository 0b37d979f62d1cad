-- Loaded lines, which have no time of receipt, and every feed line once.
FROM crm_sales_details UNION ALL BY NAME FROM distinct_sales_updates
