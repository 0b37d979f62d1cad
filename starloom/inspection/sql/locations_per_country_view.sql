SELECT cntry AS country, count(*) AS locations FROM silver_locations GROUP BY cntry
