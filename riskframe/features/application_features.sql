WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed),
        [*COLUMNS('^amt_req_')] AS enquiries,
        [*COLUMNS('^ext_source_')] AS ratings,
        [*COLUMNS('_social_circle$')] AS circle,
        [*COLUMNS('^flag_[^d]')] AS contacts,
        [*COLUMNS('^flag_document_')] AS document_flags
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
)
SELECT sk_id_curr, target, document_flags,
    COLUMNS('^(amt_|days_|cnt_|obs_|def_|ext_source_|car_age|dwelling_area|flag_[^d])'),
    coalesce(list_sum(enquiries), 0) AS hdwmqy,
    list_avg(enquiries) AS mean_eq,
    days_employed / nullif(days_birth, 0) AS days_work,
    abs(days_birth) - abs(days_employed) AS days_unemp,
    amt_income_total / nullif(amt_goods_price, 0) AS inc_per_price,
    amt_credit / nullif(amt_goods_price, 0) AS cred_per_price,
    amt_annuity / nullif(amt_goods_price, 0) AS ann_per_price,
    amt_income_total / nullif(cnt_fam_members + 1, 0) AS inc_per,
    amt_income_total / nullif(amt_credit, 0) AS inc_per_cred,
    days_employed / nullif(amt_credit, 0) AS emp_per_cred,
    amt_annuity / nullif(amt_credit, 0) AS pay_rate,
    amt_income_total - amt_annuity AS loan_pay,
    floor(coalesce(list_sum(circle), 0) / 4) AS soc_cir,
    coalesce(list_sum(contacts), 0)::INT AS contact,
    list_avg(ratings) AS ext_mean,
    list_median(ratings) AS ext_med,
    list_min(ratings) AS ext_min,
    list_max(ratings) AS ext_max,
    len(list_filter(document_flags, lambda flag: flag = 1))::INT AS document_count
FROM forms
