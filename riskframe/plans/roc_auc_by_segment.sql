-- The AUC is worked out from the positives' mean ranks, as the Mann-Whitney statistic.
WITH cells AS (
    FROM (FROM application_train WHERE ext_source_2 IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_(kind|level|sector|channel)$|^occupation$')))
), ranked AS (
    SELECT column_name, value, target,
        rank() OVER (PARTITION BY column_name, value ORDER BY ext_source_2 DESC)
            + (count(*) OVER (PARTITION BY column_name, value, ext_source_2) - 1) / 2 AS mean_rank
    FROM cells
)
SELECT column_name, value,
    count(*) FILTER (target = 1) AS n_positive,
    count(*) FILTER (target = 0) AS n_negative,
    (sum(mean_rank * target) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY column_name, value
