-- The AUC is worked out from the positives' mean ranks, as the Mann-Whitney statistic.
WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM application_train
), cells AS (
    FROM (SELECT target, COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')::DOUBLE FROM forms)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mean_rank
    FROM cells
), areas AS (
    SELECT column_name, count(*) AS n, sum(target) AS positives,
        (sum(mean_rank * target) - positives * (positives + 1) / 2) / (positives * (n - positives)) AS auc
    FROM ranked
    GROUP BY column_name
    HAVING positives BETWEEN 1 AND n - 1
)
SELECT row_number() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC, column_name)::INT AS rank,
    column_name, n, auc
FROM areas
QUALIFY rank <= 20
