SELECT * EXCLUDE (flag) FROM ranked_customer_records WHERE flag = 1
