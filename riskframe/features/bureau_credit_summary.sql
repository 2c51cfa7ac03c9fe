WITH spans AS (
    SELECT sk_id_bureau,
        count(*) AS n_rows,
        min(months_balance) AS months_balance_min,
        max(months_balance) AS months_balance_max,
        sum(months_balance)::BIGINT AS months_balance_sum
    FROM bureau_balance
    GROUP BY sk_id_bureau
), counted AS (
    SELECT sk_id_bureau, status, count(*) AS n
    FROM bureau_balance
    WHERE status NOT IN ('XNA', 'XAP')
    GROUP BY sk_id_bureau, status
), statuses AS (
    SELECT sk_id_bureau,
        min(status) AS status_min,
        max(status) AS status_max,
        first(status ORDER BY n DESC, status) AS status_mode
    FROM counted
    GROUP BY sk_id_bureau
)
SELECT *
FROM (SELECT sk_id_bureau, sk_id_curr FROM bureau)
JOIN spans USING (sk_id_bureau)
LEFT JOIN statuses USING (sk_id_bureau)
