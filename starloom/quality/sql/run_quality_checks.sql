SELECT *, findings = 0 AS passed
FROM (
    SELECT 'check_primary_key', 'bronze', count(*) FROM check_primary_key
    UNION ALL SELECT 'check_whitespace', 'bronze', count(*) FROM check_whitespace
    UNION ALL SELECT 'check_non_negative', 'bronze', count(*) FROM check_non_negative
    UNION ALL SELECT 'check_inverted_range', 'bronze', count(*) FROM check_inverted_range
    UNION ALL SELECT 'check_int_date', 'bronze', count(*) FROM check_int_date
    UNION ALL SELECT 'check_date_order', 'silver', count(*) FROM check_date_order
    UNION ALL SELECT 'check_measures', 'silver', count(*) FROM check_measures
    UNION ALL SELECT 'check_join_fanout', 'gold', count(*) FROM check_join_fanout
    UNION ALL SELECT 'check_current_unique', 'gold', count(*) FROM check_current_unique
) AS results(check_name, layer, findings)
