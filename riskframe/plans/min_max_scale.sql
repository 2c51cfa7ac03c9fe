WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
), numbers AS (
    SELECT sk_id_curr, target IS NOT NULL AS training, COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')::DOUBLE
    FROM forms
), shifted AS (
    SELECT sk_id_curr, training,
        COLUMNS(* EXCLUDE (sk_id_curr, training))
            - min(COLUMNS(* EXCLUDE (sk_id_curr, training))) FILTER (training) OVER ()
    FROM numbers
)
SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, training)) / coalesce(
    nullif(max(COLUMNS(* EXCLUDE (sk_id_curr, training))) FILTER (training) OVER (), 0), 1
)
FROM shifted
