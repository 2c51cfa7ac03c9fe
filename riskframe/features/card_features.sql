-- DuckDB divides by zero as IEEE 754 does: x/0 is infinite, and 0/0 is NaN.
WITH months AS (
    SELECT *,
        nullif(amt_balance / amt_credit_limit_actual, 'NaN') AS ratio_ab_acl,
        nullif(amt_payment_total_current / amt_total_receivable, 'NaN') AS ratio_tc_tr,
        nullif(amt_payment_current / amt_recivable, 'NaN') AS ratio_pc_ar,
        nullif(amt_total_receivable / amt_payment_total_current, 'NaN') AS diff_tr_tc,
        nullif(amt_payment_current / amt_payment_total_current, 'NaN') AS ratio_pc_ptc
    FROM credit_card_balance
), features AS (
    SELECT sk_id_curr,
        min(COLUMNS('^(months_balance|amt_balance|ratio_.*|diff_tr_tc)$')) AS "\0_min",
        max(COLUMNS('^(months_balance|amt_balance|ratio_.*|diff_tr_tc)$')) AS "\0_max",
        max(COLUMNS('^(..._drawings_(atm_|pos_)?current|amt_payment.*|amt_credit.*)$')) AS "\0_max",
        avg(COLUMNS('^(cnt_instalment.*|amt_balance|amt_credit.*|amt_rec.*|amt_total.*)$')) AS "\0_mean",
        avg(COLUMNS('^(ratio_.*|diff_tr_tc)$')) AS "\0_mean",
        coalesce(sum(COLUMNS('^(cnt_instalment.*|amt_balance|amt_rec.*)$')), 0) AS "\0_sum",
        var_samp(amt_credit_limit_actual) AS amt_credit_limit_actual_var,
        count(*) AS months_balance_size,
        count(*) AS cc_count
    FROM months
    GROUP BY sk_id_curr
)
SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM features
