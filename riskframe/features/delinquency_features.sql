WITH payments AS (
    SELECT *,
        nullif(amt_payment / amt_instalment, 'NaN') AS payment_perc,
        amt_instalment - amt_payment AS payment_diff,
        greatest(days_entry_payment - days_instalment, 0) AS dpd,
        greatest(days_instalment - days_entry_payment, 0) AS dbd
    FROM installments_payments
), features AS (
    SELECT sk_id_curr,
        count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
        max(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry.*)$')) AS "instal_\0_max",
        avg(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry.*)$')) AS "instal_\0_mean",
        coalesce(sum(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry.*)$')), 0) AS "instal_\0_sum",
        CASE WHEN bool_and(isfinite(payment_perc))
            THEN var_samp(payment_perc) FILTER (isfinite(payment_perc))
        END AS instal_payment_perc_var,
        var_samp(payment_diff) AS instal_payment_diff_var,
        min(amt_payment) AS instal_amt_payment_min,
        count(*) AS instal_count
    FROM payments
    GROUP BY sk_id_curr
)
SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM features
