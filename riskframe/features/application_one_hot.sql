WITH forms AS (
    FROM application_train UNION ALL BY NAME FROM application_test
), cells AS (
    UNPIVOT forms ON contract_kind, income_kind, education_level, housing_kind, occupation,
        employer_sector, referral_channel
    INTO NAME column_name VALUE value
), numbered AS (
    SELECT sk_id_curr, column_name, column_name || '_' || value AS feature,
        (dense_rank() OVER (ORDER BY column_name, value) - 1)::INT AS position
    FROM cells
)
SELECT *, max(position) OVER () + 1 AS width FROM numbered
