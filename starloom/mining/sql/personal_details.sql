SELECT DISTINCT customer_id, upper(first_name) AS first_name, upper(last_name) AS last_name,
       birthdate
FROM dim_customers
WHERE first_name <> '' AND last_name <> '' AND birthdate IS NOT NULL
