WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM application_train
), cells AS (
    FROM (SELECT COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')::DOUBLE FROM forms)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS deviation FROM cells
)
SELECT column_name, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean, stddev_pop(value) AS stddev,
    CASE WHEN min_value < max_value THEN avg(deviation ** 3) / stddev ** 3 END AS skewness
FROM centred
GROUP BY column_name
