WITH nulls AS (
    SELECT count(*) AS n_rows, count(*) - count(COLUMNS(* EXCLUDE (sk_id_curr, target)))
    FROM application_train
)
SELECT column_name, n_null, n_null / n_rows AS null_share,
    null_share > 0.7 AS drop_by_share,
    n_null > 170000 AS drop_by_count
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)
