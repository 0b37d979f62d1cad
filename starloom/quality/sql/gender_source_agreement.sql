SELECT cst_gndr AS crm_gender, gen AS erp_gender, count(DISTINCT cst_id) AS customers, gender,
       concat(cst_gndr, gen) IN ('FemaleMale', 'MaleFemale') AS conflict
FROM mastered_genders
GROUP BY ALL
