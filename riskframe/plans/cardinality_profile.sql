WITH cells (table_name, column_name, value, is_cell) AS (
    SELECT 'application_train', *, true FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'application_test', *, true FROM (SELECT COLUMNS(*)::VARCHAR FROM application_test)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'previous_application', *, true FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'application_train', 'application_test', 'previous_application'
    )
)
SELECT table_name, column_name, count(DISTINCT value) AS n_distinct,
    n_distinct + (count(value) < count(is_cell))::INT AS n_distinct_with_null
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
