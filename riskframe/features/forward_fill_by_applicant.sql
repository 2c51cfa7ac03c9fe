WITH credits AS (
    SELECT * EXCLUDE (credit_active, credit_currency, credit_type),
        nullif(nullif(COLUMNS('^credit_(active|currency|type)$'), 'XNA'), 'XAP')
    FROM bureau
)
SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (
    PARTITION BY credits.sk_id_curr
    ORDER BY credits.days_credit NULLS LAST, credits.sk_id_bureau
    ROWS UNBOUNDED PRECEDING
)
FROM credits
