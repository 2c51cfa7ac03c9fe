SELECT sk_id_curr, target,
    count(*) OVER (PARTITION BY target) AS class_count,
    count(*) OVER () / (count(DISTINCT target) OVER () * class_count) AS balanced_weight,
    CASE WHEN target = 0 THEN 1 ELSE sum(1 - target) OVER () / class_count END AS positive_weight
FROM application_train
