SELECT cid, bdate, TIMESTAMP '2025-01-01' AS checked_at FROM erp_cust_az12 WHERE bdate > checked_at
