WITH forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM application_train
), cells AS (
    FROM (
        SELECT sk_id_curr, COLUMNS('^(amt|days|cnt|obs|def|ext|car|dwelling|flag)_|^target$')::DOUBLE
        FROM forms
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_rows,
        CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1
            AND count(DISTINCT b.value + 0 * a.value) > 1 THEN corr(a.value, b.value) END AS r
    FROM cells a JOIN cells b ON a.sk_id_curr = b.sk_id_curr AND a.name < b.name
    GROUP BY ALL
)
SELECT column_a, column_b, n_rows, if(abs(r) < 1e-9, 0, r) AS correlation FROM pairs
