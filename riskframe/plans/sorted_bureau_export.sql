SELECT row_number() OVER (ORDER BY sk_id_curr, days_credit NULLS LAST, sk_id_bureau) AS position,
    sk_id_curr, sk_id_bureau, days_credit
FROM bureau
