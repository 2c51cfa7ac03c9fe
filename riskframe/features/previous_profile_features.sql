WITH cleared AS (
    SELECT COLUMNS('^(sk|amt|hour|rate|sellerplace)_.*$'), days_decision,
        nullif(COLUMNS('^days_(first|last|termination).*$'), 365243)
    FROM previous_application
), compared AS (
    SELECT *,
        nullif(amt_application / amt_credit, 'NaN') AS ratio_amt_application_to_amt_credit,
        nullif(amt_credit / amt_annuity, 'NaN') AS ratio_amt_credit_to_amt_annuity,
        nullif(amt_application / amt_annuity, 'NaN') AS ratio_amt_application_to_amt_annuity,
        amt_credit - amt_goods_price AS diff_amt_credit_minus_amt_goods_price,
        amt_application - amt_goods_price AS diff_amt_application_minus_amt_goods_price,
        rate_down_payment - rate_interest_primary
            AS diff_rate_down_payment_minus_rate_interest_primary,
        days_last_due - days_first_due AS diff_days_last_due_minus_days_first_due
    FROM cleared
), filled AS (
    SELECT last_value(COLUMNS(* EXCLUDE (sk_id_prev)) IGNORE NULLS) OVER (
        PARTITION BY compared.sk_id_curr
        ORDER BY compared.days_decision NULLS LAST, sk_id_prev
        ROWS UNBOUNDED PRECEDING
    )
    FROM compared
), moments AS (
    SELECT sk_id_curr, [
        min(COLUMNS('^(se|[^s]).*$')),
        max(COLUMNS('^(se|[^s]).*$')),
        avg(COLUMNS('^(se|[^s]).*$')),
        CASE WHEN isfinite(avg(COLUMNS('^(se|[^s]).*$')))
            THEN var_samp(nullif(nullif(COLUMNS('^(se|[^s]).*$'), 'inf'), '-inf'))
        END
    ] AS "\0_stats"
    FROM filled
    GROUP BY sk_id_curr
), texts AS (
    SELECT sk_id_curr, sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS in_training,
        coalesce(COLUMNS('^(name|weekday|n?flag|code|channel|product)_.*$')::VARCHAR, 'XNA')
    FROM previous_application
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (sk_id_curr, in_training)) INTO NAME column_name VALUE value
), codes AS (
    SELECT column_name, value, row_number() OVER (
        PARTITION BY column_name
        ORDER BY CASE WHEN column_name LIKE 'nflag%' THEN TRY_CAST(value AS INT) END, value
    ) - 1 AS code
    FROM cells
    WHERE in_training AND value NOT IN ('XNA', 'XAP')
    GROUP BY column_name, value
), counted AS (
    SELECT sk_id_curr, column_name, coalesce(code, n_codes, 0)::INT AS code, count(*) AS n
    FROM cells
    LEFT JOIN codes USING (column_name, value)
    LEFT JOIN (SELECT column_name, count(*) AS n_codes FROM codes GROUP BY ALL) USING (column_name)
    GROUP BY ALL
), commonest AS (
    SELECT sk_id_curr, column_name, first(code ORDER BY n DESC, code) AS code
    FROM counted
    GROUP BY sk_id_curr, column_name
), modes AS (
    PIVOT commonest ON column_name IN (
        'name_contract_type', 'weekday_appr_process_start', 'flag_last_appl_per_contract',
        'nflag_last_appl_in_day', 'name_cash_loan_purpose', 'name_contract_status',
        'name_payment_type', 'code_reject_reason', 'name_type_suite', 'name_client_type',
        'name_goods_category', 'name_portfolio', 'name_product_type', 'channel_type',
        'name_seller_industry', 'name_yield_group', 'product_combination',
        'nflag_insured_on_approval'
    ) USING max(code) AS mode GROUP BY sk_id_curr
)
SELECT modes.*,
    list_transform(COLUMNS('^.*_stats$'), lambda each: CASE WHEN isfinite(each) THEN each END)
FROM moments JOIN modes USING (sk_id_curr)
