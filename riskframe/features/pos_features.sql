SELECT sk_id_curr,
    sum(months_balance)::BIGINT AS pos_months_balance_sum,
    max(months_balance) AS pos_months_balance_max,
    avg(COLUMNS('^(months_balance|cnt_.*|sk_dpd.*)$')) AS "pos_\0_mean",
    count(*) AS pos_cnt,
    avg(cnt_instalment_future) FILTER (months_balance >= -24) AS m24_cnt_instalment_future_mean,
    max(cnt_instalment_future) FILTER (months_balance >= -24) AS m24_cnt_instalment_future_max,
    avg(cnt_instalment_future) FILTER (months_balance >= -12) AS m12_cnt_instalment_future_mean,
    max(cnt_instalment_future) FILTER (months_balance >= -12) AS m12_cnt_instalment_future_max,
    avg(COLUMNS('^(cnt_|sk_dpd).*$')) FILTER (name_contract_status = 'Active') AS "active_\0_mean",
    max(COLUMNS('^(cnt_|sk_dpd).*$')) FILTER (name_contract_status = 'Active') AS "active_\0_max",
    avg(COLUMNS('^(cnt_|sk_dpd).*$')) FILTER (name_contract_status = 'Completed') AS "completed_\0_mean",
    max(COLUMNS('^(cnt_|sk_dpd).*$')) FILTER (name_contract_status = 'Completed') AS "completed_\0_max"
FROM pos_cash_balance
WHERE name_contract_status IS DISTINCT FROM 'XNA'
GROUP BY sk_id_curr
