WITH texts AS (
    SELECT column_name, value, count(value) AS n
    FROM (SELECT COLUMNS('_(kind|level|sector|channel)$|^occupation$') FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
), numbers AS (
    SELECT column_name, value, count(value) AS n
    FROM (SELECT COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')::DOUBLE FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, 'categorical' AS role, count(*) AS n_values,
    first(value ORDER BY n DESC, value) AS fill_text, NULL::DOUBLE AS fill_number
FROM texts
GROUP BY column_name
UNION ALL
SELECT column_name, CASE WHEN count(*) <= 10 THEN 'discrete' ELSE 'continuous' END, count(*), NULL,
    CASE WHEN count(*) <= 10 THEN first(value ORDER BY n DESC, value) ELSE sum(value * n) / sum(n) END
FROM numbers
GROUP BY column_name
