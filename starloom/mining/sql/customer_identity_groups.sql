WITH RECURSIVE links AS (
    SELECT a.cst_id AS one, b.cst_id AS other
    FROM crm_cust_info AS a
    JOIN crm_cust_info AS b ON upper(rtrim(a.cst_key, ' ')) = upper(rtrim(b.cst_key, ' '))
    WHERE rtrim(a.cst_key, ' ') <> '' AND a.cst_id <> b.cst_id
    UNION
    SELECT a.customer_id, b.customer_id
    FROM personal_details AS a JOIN personal_details AS b USING (first_name, last_name, birthdate)
), reached(customer_id, member) AS (
    SELECT cst_id, cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS master_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
