WITH history (source, sk_id_curr) AS (
    SELECT 'bureau', sk_id_curr FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_curr FROM bureau JOIN bureau_balance USING (sk_id_bureau)
    UNION ALL SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
), sizes AS (
    SELECT source, sk_id_curr, count(*) AS n FROM history GROUP BY source, sk_id_curr
), applicants AS (
    SELECT sk_id_curr, target, unnest([
        'bureau', 'bureau_balance', 'previous_application', 'pos_cash_balance',
        'credit_card_balance', 'installments_payments'
    ]) AS source
    FROM application_train
)
SELECT source, n IS NOT NULL AS has_history, count(*) AS n_applicants,
    coalesce(sum(n), 0)::BIGINT AS n_history_rows, avg(target) AS default_rate
FROM applicants LEFT JOIN sizes USING (source, sk_id_curr)
GROUP BY source, has_history
