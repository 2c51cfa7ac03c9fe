SELECT sk_id_prev, sk_id_curr,
    cnt_payment * amt_annuity - amt_credit AS extra_paid,
    cnt_payment * amt_annuity - amt_down_payment AS to_pay,
    (1 / nullif(cnt_payment, 0)) * (cnt_payment * amt_annuity / nullif(amt_credit, 0) - 1) AS roi,
    amt_credit * roi * cnt_payment / 100 AS si,
    CASE WHEN code_reject_reason = 'XAP' THEN 1 ELSE 0 END AS xap,
    CASE WHEN amt_down_payment <= 0.4::DOUBLE * amt_credit THEN 1 ELSE 0 END AS dp
FROM previous_application
