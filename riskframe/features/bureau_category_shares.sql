WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS n_credits FROM bureau
), cells AS (
    UNPIVOT credits ON credit_active, credit_currency, credit_type INTO NAME column_name VALUE value
)
SELECT sk_id_curr, column_name, value, count(*) / n_credits AS share
FROM cells
GROUP BY sk_id_curr, column_name, value, n_credits
