WITH snapshots AS (
    SELECT * FROM pos_cash_balance WHERE name_contract_status IS DISTINCT FROM 'XNA'
), compared AS (
    SELECT sk_id_curr, name_contract_status,
        unnest((SELECT list_distinct(list(DISTINCT name_contract_status)) FROM snapshots)) AS status
    FROM snapshots
)
SELECT sk_id_curr, status, count(*) FILTER (name_contract_status = status) / count(*) AS share
FROM compared
GROUP BY sk_id_curr, status
