SELECT cid, dwh_create_date FROM silver_locations
