WITH daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS content
    FROM customer_records
    WHERE cst_create_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cst_id, cst_create_date ORDER BY update_id DESC NULLS LAST, flag) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY content IS DISTINCT FROM
        (lag(content) OVER (PARTITION BY cst_id ORDER BY cst_create_date))
)
SELECT cst_id, (row_number() OVER by_date)::INTEGER AS version_no, cst_key, cst_firstname,
       cst_lastname, cst_marital_status, cst_gndr, cst_create_date AS valid_from,
       lead(cst_create_date) OVER by_date - 1 AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY cst_id ORDER BY cst_create_date)
