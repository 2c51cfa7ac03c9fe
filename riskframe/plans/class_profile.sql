WITH texts AS (
    SELECT target, COLUMNS('_(kind|level|sector|channel)$|^occupation$'), COLUMNS('^flag_')::VARCHAR
    FROM application_train
)
SELECT column_name, value, target, count(*) AS n,
    n / sum(n) OVER (PARTITION BY column_name, target) AS class_share
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
GROUP BY column_name, value, target
