WITH codes AS (
    SELECT name_contract_status, row_number() OVER (ORDER BY name_contract_status) - 1 AS code
    FROM credit_card_balance SEMI JOIN application_train USING (sk_id_curr)
    WHERE name_contract_status NOT IN ('XNA', 'XAP')
    GROUP BY name_contract_status
), months AS (
    SELECT *,
        coalesce(code, (SELECT count(*) FROM codes)) AS status_code,
        coalesce(amt_drawings_atm_current, 0) + coalesce(amt_drawings_current, 0)
            + coalesce(amt_drawings_other_current, 0) + coalesce(amt_drawings_pos_current, 0)
            AS sum_draw,
        coalesce(cnt_drawings_atm_current, 0) + coalesce(cnt_drawings_current, 0)
            + coalesce(cnt_drawings_other_current, 0) + coalesce(cnt_drawings_pos_current, 0)
            AS sum_cntdraw,
        nullif(sum_draw / sum_cntdraw, 'NaN') AS ratio_draw,
        nullif(amt_receivable_principal / amt_recivable, 'NaN') AS ratio_rp_ar,
        nullif(amt_balance / amt_credit_limit_actual, 'NaN') AS ratio_ab_acl,
        nullif(amt_payment_total_current / amt_total_receivable, 'NaN') AS ratio_tc_tr,
        nullif(amt_payment_current / amt_recivable, 'NaN') AS ratio_pc_ar,
        nullif(amt_total_receivable / amt_payment_total_current, 'NaN') AS diff_tr_tc,
        nullif(amt_payment_current / amt_payment_total_current, 'NaN') AS ratio_pc_ptc
    FROM credit_card_balance LEFT JOIN codes USING (name_contract_status)
), features AS (
    SELECT sk_id_curr,
        min(COLUMNS('^(months_balance|amt_balance|amt_credit.*|ratio_.*|diff_.*|sum_.*)$')) AS "\0_min",
        max(COLUMNS('^(months_balance|amt_balance|amt_credit.*|ratio_.*|diff_.*|sum_.*)$')) AS "\0_max",
        max(COLUMNS('^(..._drawings_.*|amt_payment.*|amt_inst_min.*|sk_dpd.*)$')) AS "\0_max",
        avg(COLUMNS('^(cnt_instalment.*|amt_balance|amt_credit.*|amt_rec.*|amt_total.*)$')) AS "\0_mean",
        avg(COLUMNS('^(ratio_.*|diff_.*|sum_.*|status_code)$')) AS "\0_mean",
        coalesce(sum(COLUMNS('^(cnt_instalment.*|amt_balance|amt_rec.*)$')), 0) AS "\0_sum",
        coalesce(sum(COLUMNS('^(amt_credit.*|sk_dpd.*)$')), 0) AS "\0_sum",
        var_samp(amt_credit_limit_actual) AS amt_credit_limit_actual_var,
        count(*) AS months_balance_size,
        count(*) AS cc_count
    FROM months
    GROUP BY sk_id_curr
), finite AS (
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM features
)
SELECT COLUMNS(lambda name: name NOT LIKE '%drawings%'),
    [amt_drawings_atm_current_max, amt_drawings_current_max,
        amt_drawings_other_current_max, amt_drawings_pos_current_max] AS amt_drawings_maxima,
    [cnt_drawings_atm_current_max, cnt_drawings_current_max,
        cnt_drawings_other_current_max, cnt_drawings_pos_current_max] AS cnt_drawings_maxima
FROM finite
