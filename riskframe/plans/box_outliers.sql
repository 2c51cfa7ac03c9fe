WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM application_train
), cells AS (
    FROM (SELECT COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling)_')::DOUBLE FROM forms)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), boxes AS (
    SELECT column_name, count(value) AS n,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence
    FROM cells
    GROUP BY column_name
)
SELECT boxes.*,
    count(*) FILTER (value < low_fence) AS n_below,
    count(*) FILTER (value > high_fence) AS n_above
FROM boxes JOIN cells USING (column_name)
GROUP BY ALL
