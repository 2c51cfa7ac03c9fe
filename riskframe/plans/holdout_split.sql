SELECT sk_id_curr, target,
    row_number() OVER (ORDER BY sk_id_curr) > count(*) OVER () * 4 // 5 AS is_holdout
FROM application_train
