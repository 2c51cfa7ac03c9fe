WITH dated AS (
    SELECT * REPLACE (
        nullif(days_instalment, 365243) AS days_instalment,
        nullif(days_entry_payment, 365243) AS days_entry_payment)
    FROM installments_payments
), payments AS (
    SELECT *,
        days_instalment - days_entry_payment AS late_pay,
        amt_instalment - amt_payment AS less_pay,
        0.5 * late_pay + 0.5 * less_pay AS late_lp,
        CASE WHEN late_pay > 0 THEN 1 ELSE 0 END AS ltp_flag,
        CASE WHEN less_pay > 0 THEN 1 ELSE 0 END AS lsp_flag
    FROM dated
), overall AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^(num|days|amt|late|less|ltp|lsp)_.*$')) AS "inst_\0_mean",
        coalesce(sum(COLUMNS('^(num_.*|.*_pay)$')), 0) AS "inst_\0_sum",
        max(COLUMNS('^(num_.*|.*_pay)$')) AS "inst_\0_max",
        min(COLUMNS('^(num_.*|.*_pay)$')) AS "inst_\0_min",
        count(*) AS cnt_inst
    FROM payments GROUP BY sk_id_curr
), d1095 AS (
    SELECT sk_id_curr,
        avg(late_pay) AS d1095_late_pay_mean,
        min(late_pay) AS d1095_late_pay_min,
        max(late_pay) AS d1095_late_pay_max,
        sum(ltp_flag)::BIGINT AS d1095_ltp_flag_sum
    FROM payments WHERE days_entry_payment >= -1095 GROUP BY sk_id_curr
), d730 AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^.*_pay$')) AS "d730_\0_mean",
        max(COLUMNS('^.*_pay$')) AS "d730_\0_max",
        min(less_pay) AS d730_less_pay_min,
        sum(COLUMNS('^.*_flag$'))::BIGINT AS "d730_\0_sum"
    FROM payments WHERE days_entry_payment >= -730 GROUP BY sk_id_curr
), d365 AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^.*_pay$')) AS "d365_\0_mean",
        max(COLUMNS('^.*_pay$')) AS "d365_\0_max",
        min(less_pay) AS d365_less_pay_min,
        sum(COLUMNS('^.*_flag$'))::BIGINT AS "d365_\0_sum"
    FROM payments WHERE days_entry_payment >= -365 GROUP BY sk_id_curr
), d180 AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^.*_pay$')) AS "d180_\0_mean",
        max(COLUMNS('^.*_pay$')) AS "d180_\0_max",
        min(less_pay) AS d180_less_pay_min,
        sum(ltp_flag)::BIGINT AS d180_ltp_flag_sum
    FROM payments WHERE days_entry_payment >= -180 GROUP BY sk_id_curr
), d90 AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^.*_pay$')) AS "d90_\0_mean",
        max(COLUMNS('^.*_pay$')) AS "d90_\0_max",
        min(COLUMNS('^.*_pay$')) AS "d90_\0_min"
    FROM payments WHERE days_entry_payment >= -90 GROUP BY sk_id_curr
)
SELECT *
FROM overall
LEFT JOIN d1095 USING (sk_id_curr)
LEFT JOIN d730 USING (sk_id_curr)
LEFT JOIN d365 USING (sk_id_curr)
LEFT JOIN d180 USING (sk_id_curr)
LEFT JOIN d90 USING (sk_id_curr)
