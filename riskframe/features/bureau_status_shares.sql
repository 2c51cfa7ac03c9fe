WITH compared AS (
    SELECT sk_id_bureau, status AS reported,
        unnest((SELECT list_distinct(list(DISTINCT status)) FROM bureau_balance)) AS status
    FROM bureau_balance
), per_credit AS (
    SELECT sk_id_bureau, status, count(*) FILTER (reported = status) / count(*) AS share
    FROM compared
    GROUP BY sk_id_bureau, status
)
SELECT sk_id_curr, status, avg(share) AS share
FROM bureau JOIN per_credit USING (sk_id_bureau)
GROUP BY sk_id_curr, status
