WITH forms AS (
    FROM application_train UNION ALL BY NAME FROM application_test
), wrapped AS (
    SELECT sk_id_curr, target,
        {text: COLUMNS('_(kind|level|sector|channel)$|^occupation$'), number: NULL::DOUBLE},
        {text: NULL::VARCHAR, number: COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')::DOUBLE}
    FROM forms
), cells AS (
    SELECT sk_id_curr, target, column_name, cell.text, cell.number
    FROM (UNPIVOT wrapped ON COLUMNS(* EXCLUDE (sk_id_curr, target)) INTO NAME column_name VALUE cell)
), counted AS (
    SELECT column_name, text, number, text IS NULL AND number IS NULL AS missing, count(*) AS n
    FROM cells
    WHERE target IS NOT NULL
    GROUP BY column_name, text, number
), fills AS (
    SELECT column_name, count(text) AS n_codes,
        first(text ORDER BY missing, n DESC, text) AS fill_text,
        CASE WHEN count(*) <= 10 THEN first(number ORDER BY missing, n DESC, number)
            ELSE sum(number * n) / sum(n) FILTER (NOT missing)
        END AS fill_number
    FROM counted
    GROUP BY column_name
    HAVING NOT bool_and(missing) AND sum(n * missing::INT) <= 170000
), codes AS (
    SELECT column_name, text, row_number() OVER (PARTITION BY column_name ORDER BY text) - 1 AS code
    FROM counted
    WHERE text IS NOT NULL
), cleaned AS (
    SELECT sk_id_curr, target, cells.column_name,
        CASE WHEN fill_text IS NOT NULL THEN coalesce(code, n_codes)
            WHEN fill_number IS NOT NULL THEN coalesce(number, fill_number)
        END AS value
    FROM cells
    LEFT JOIN fills USING (column_name)
    LEFT JOIN codes
        ON codes.column_name = cells.column_name AND codes.text = coalesce(cells.text, fill_text)
)
SELECT sk_id_curr, target,
    COLUMNS('_(kind|level|sector|channel)$|^occupation$')::INT,
    COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')
FROM (PIVOT cleaned ON column_name IN (
    'contract_kind', 'income_kind', 'education_level', 'housing_kind', 'occupation',
    'employer_sector', 'referral_channel', 'amt_income_total', 'amt_credit', 'amt_annuity',
    'amt_goods_price', 'days_birth', 'days_employed', 'cnt_fam_members',
    'obs_30_cnt_social_circle', 'def_30_cnt_social_circle', 'obs_60_cnt_social_circle',
    'def_60_cnt_social_circle', 'amt_req_credit_bureau_hour', 'amt_req_credit_bureau_day',
    'amt_req_credit_bureau_week', 'amt_req_credit_bureau_mon', 'amt_req_credit_bureau_qrt',
    'amt_req_credit_bureau_year', 'ext_source_1', 'ext_source_2', 'ext_source_3', 'car_age',
    'dwelling_area', 'flag_mobil', 'flag_emp_phone', 'flag_work_phone', 'flag_cont_mobile',
    'flag_phone', 'flag_email', 'flag_document_2', 'flag_document_3', 'flag_document_4',
    'flag_document_5', 'flag_document_6', 'flag_document_7', 'flag_document_8', 'flag_document_9',
    'flag_document_10', 'flag_document_11', 'flag_document_12', 'flag_document_13',
    'flag_document_14', 'flag_document_15', 'flag_document_16', 'flag_document_17',
    'flag_document_18', 'flag_document_19', 'flag_document_20', 'flag_document_21'
) USING max(value) GROUP BY sk_id_curr, target)
