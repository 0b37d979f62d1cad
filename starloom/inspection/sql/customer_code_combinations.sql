SELECT cst_material_status, cst_gender FROM crm_cust_info GROUP BY ALL
