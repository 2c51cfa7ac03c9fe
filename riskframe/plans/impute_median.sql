WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
), numbers AS (
    SELECT sk_id_curr, target IS NOT NULL AS training, COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_')::DOUBLE
    FROM forms
)
SELECT sk_id_curr,
    CASE WHEN count(COLUMNS(* EXCLUDE (sk_id_curr, training))) FILTER (training) OVER () > 0
        THEN coalesce(
            COLUMNS(* EXCLUDE (sk_id_curr, training)),
            median(COLUMNS(* EXCLUDE (sk_id_curr, training))) FILTER (training) OVER ()
        )
    END
FROM numbers
