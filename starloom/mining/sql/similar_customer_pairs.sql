-- DuckDB counts edits in bytes, so each pair's characters are first replaced by single bytes.
WITH pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
           if(a.first_name = b.first_name, a.last_name, a.first_name) AS one,
           if(a.first_name = b.first_name, b.last_name, b.first_name) AS other,
           array_to_string(list_distinct(string_split(one || other, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '') AS bytes
    FROM personal_details AS a
    JOIN personal_details AS b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
    WHERE a.first_name = b.first_name OR a.last_name = b.last_name
)
SELECT customer_a, customer_b,
       min(levenshtein(translate(one, letters, bytes), translate(other, letters, bytes)))::INTEGER
           AS edits
FROM pairs
GROUP BY ALL
HAVING edits <= 2
