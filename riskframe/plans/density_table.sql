WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM application_train
), cells AS (
    FROM (SELECT COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling)_')::DOUBLE FROM forms)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), extents AS (
    SELECT column_name, min(value) AS low, max(value) AS high, count(*) AS n_values
    FROM cells
    GROUP BY column_name
    HAVING low < high
), counts AS (
    SELECT column_name, least(floor(50 * (value - low) / (high - low)), 49) AS bin, count(*) AS n
    FROM cells JOIN extents USING (column_name)
    GROUP BY column_name, bin
), bins AS (
    SELECT *, (high - low) / 50 AS width, unnest(range(50))::INT AS bin FROM extents
)
SELECT column_name, bins.bin, low + bins.bin * width AS bin_start, width, coalesce(n, 0) AS n,
    coalesce(n, 0) / (n_values * width) AS density
FROM bins LEFT JOIN counts USING (column_name, bin)
