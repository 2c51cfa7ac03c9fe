WITH texts AS (
    SELECT sk_id_curr, target IS NOT NULL AS training, COLUMNS('_(kind|level|sector|channel)$|^occupation$')
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, training))))
), codes AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
    FROM cells
    WHERE training AND value IS NOT NULL
    GROUP BY column_name, value
), coded AS (
    SELECT sk_id_curr, column_name,
        coalesce(code, max(code) OVER (PARTITION BY column_name) + 1, 0)::INT AS code
    FROM cells LEFT JOIN codes USING (column_name, value)
)
PIVOT coded ON column_name IN (
    'contract_kind', 'income_kind', 'education_level', 'housing_kind', 'occupation',
    'employer_sector', 'referral_channel'
) USING max(code) GROUP BY sk_id_curr
