WITH applications AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'days%'),
        nullif(COLUMNS('^days_.*$'), 365243),
        cnt_payment * amt_annuity - amt_credit AS extra_paid,
        cnt_payment * amt_annuity - amt_down_payment AS to_pay,
        nullif((1 / cnt_payment) * (cnt_payment * amt_annuity / amt_credit - 1), 'NaN') AS roi,
        nullif(amt_credit * roi * cnt_payment / 100, 'NaN') AS si,
        CASE WHEN code_reject_reason = 'XAP' THEN 1 ELSE 0 END AS xap,
        CASE WHEN amt_down_payment <= 0.4::DOUBLE * amt_credit THEN 1 ELSE 0 END AS dp,
        name_contract_status IN ('Refused', 'Canceled') AS not_granted,
        name_contract_status = 'Approved' AS granted
    FROM previous_application
), features AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^(amt|hour|nflag|rate|days|sellerplace|cnt)_.*$')) AS "prev_\0_mean",
        avg(COLUMNS('^(extra_paid|to_pay|roi|si|xap|dp)$')) AS "prev_\0_mean",
        max(COLUMNS('^(amt_(annuity|credit|down_payment)|days_.*(due|termination).*|hour_.*)$'))
            AS "prev_\0_max",
        avg(COLUMNS('^(amt_(annuity|credit|down.*)|roi|to_pay)$')) FILTER (not_granted) AS "cr_\0_mean",
        max(COLUMNS('^(amt_(annuity|credit|down.*)|roi|to_pay)$')) FILTER (not_granted) AS "cr_\0_max",
        avg(COLUMNS('^(amt_(annuity|credit|down.*)|roi|to_pay)$')) FILTER (granted) AS "va_\0_mean",
        max(COLUMNS('^(amt_(annuity|credit|down.*)|roi|to_pay)$')) FILTER (granted) AS "va_\0_max"
    FROM applications
    GROUP BY sk_id_curr
)
SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM features
