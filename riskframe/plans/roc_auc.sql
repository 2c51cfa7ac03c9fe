-- The AUC is worked out from the positives' mean ranks, as the Mann-Whitney statistic.
WITH cells AS (
    FROM (SELECT target, COLUMNS('^ext_source_') FROM application_train)
    UNPIVOT INCLUDE NULLS (rating FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY score_name ORDER BY rating DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY score_name, rating) - 1) / 2 AS mean_rank
    FROM cells
)
SELECT score_name,
    count(rating) FILTER (target = 1) AS n_positive,
    count(rating) FILTER (target = 0) AS n_negative,
    (sum(mean_rank * target) FILTER (rating IS NOT NULL) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY score_name
