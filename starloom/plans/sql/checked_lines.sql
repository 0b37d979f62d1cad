-- Every data line of the extracts with its fields and, if it is refused, the reason.
WITH lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: nullif(f, '')) AS fields
    FROM extract_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), cells AS (
    SELECT file_name, line_no, len(fields) = width AS complete, place, column_name, data_type,
           fields[place] AS field, regexp_full_match(field, '[+-]?[0-9]+') AS is_whole
    FROM lines JOIN extract_columns USING (source_table)
), faults AS (
    SELECT file_name, line_no,
           CASE WHEN NOT complete THEN 'field_count'
                WHEN data_type = 'string' THEN 'too_long'
                ELSE 'bad_value' END AS reason,
           if(complete, column_name, NULL) AS column_name
    FROM cells
    WHERE NOT complete OR (field IS NOT NULL AND NOT coalesce(CASE data_type
        WHEN 'string' THEN length(field) <= 50
        WHEN 'int' THEN is_whole AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN is_whole AND try_cast(field AS BIGINT) IS NOT NULL
        ELSE regexp_matches(field, '^[0-9]{4}-') AND field >= '0001' AND (
            field = strftime(try_strptime(field, '%Y-%m-%d'), '%Y-%m-%d')
            OR data_type <> 'date'
               AND field = strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
    END, false))
    QUALIFY place = min(place) OVER (PARTITION BY file_name, line_no)
)
SELECT * FROM lines LEFT JOIN faults USING (file_name, line_no)
