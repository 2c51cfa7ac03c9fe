WITH months AS (
    SELECT sk_id_bureau,
        min(months_balance) AS months_balance_min,
        max(months_balance) AS months_balance_max,
        sum(months_balance) AS months_balance_sum
    FROM bureau_balance
    GROUP BY sk_id_bureau
), credits AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'days%'),
        nullif(COLUMNS('^days_.*$'), 365243),
        amt_annuity - amt_credit_sum AS ex_pay,
        nullif(amt_credit_sum_debt / amt_credit_sum, 'NaN') AS debt,
        nullif(amt_annuity / amt_credit_sum, 'NaN') AS annu_per_cred
    FROM bureau LEFT JOIN months USING (sk_id_bureau)
), overall AS (
    SELECT sk_id_curr,
        min(days_credit) AS days_credit_min,
        abs(min(days_credit) / 365) AS abs_cre_max,
        coalesce(sum(COLUMNS('^amt_credit_sum_(debt|overdue)$')), 0) AS "\0_sum",
        avg(COLUMNS('^(credit_day_overdue|days_.*_.*|cnt_credit_prolong|months_.*)$')) AS "\0_mean",
        avg(COLUMNS('^amt_(credit_max_overdue|credit_sum|credit_sum_limit|annuity)$')) AS "\0_mean",
        avg(COLUMNS('^(ex_pay|debt|annu_per_cred)$')) AS "\0_mean",
        max(amt_credit_max_overdue) AS amt_credit_max_overdue_max,
        count(*) AS cnt
    FROM credits
    GROUP BY sk_id_curr
), by_state AS (
    SELECT sk_id_curr, credit_active, days_credit, days_credit_enddate,
        amt_credit_sum, amt_credit_max_overdue, amt_credit_sum_limit, amt_credit_sum_debt
    FROM credits
), active AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^(days|amt)_.*$')) AS "active_\0_mean",
        max(COLUMNS('^(days|amt)_.*$')) AS "active_\0_max"
    FROM by_state
    WHERE credit_active = 'Active'
    GROUP BY sk_id_curr
), closed AS (
    SELECT sk_id_curr,
        avg(COLUMNS('^(days|amt)_.*$')) AS "closed_\0_mean",
        max(COLUMNS('^(days|amt)_.*$')) AS "closed_\0_max"
    FROM (SELECT * EXCLUDE (amt_credit_sum_debt) FROM by_state)
    WHERE credit_active = 'Closed'
    GROUP BY sk_id_curr
)
SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END
FROM (FROM overall LEFT JOIN active USING (sk_id_curr) LEFT JOIN closed USING (sk_id_curr))
