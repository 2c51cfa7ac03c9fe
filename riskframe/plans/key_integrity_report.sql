WITH children (child_table, key_column, key) AS (
    SELECT 'bureau', 'sk_id_curr', sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_prev', sk_id_prev FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_prev', sk_id_prev FROM installments_payments
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau FROM bureau_balance
), parents (key_column, key) AS (
    SELECT 'sk_id_curr', sk_id_curr FROM application_train
    UNION ALL SELECT 'sk_id_curr', sk_id_curr FROM application_test
    UNION ALL SELECT 'sk_id_prev', sk_id_prev FROM previous_application
    UNION ALL SELECT 'sk_id_bureau', sk_id_bureau FROM bureau
), fan_out AS (
    SELECT child_table, key_column, children.key, parents.key IS NULL AS orphan, count(*) AS n
    FROM children LEFT JOIN parents USING (key_column, key)
    GROUP BY ALL
), links (child_table, key_column) AS (
    SELECT unnest([
        'bureau', 'previous_application', 'pos_cash_balance', 'credit_card_balance',
        'installments_payments'
    ]), 'sk_id_curr'
    UNION ALL
    SELECT unnest(['pos_cash_balance', 'credit_card_balance', 'installments_payments']), 'sk_id_prev'
    UNION ALL
    SELECT 'bureau_balance', 'sk_id_bureau'
), parent_counts AS (
    SELECT key_column, count(*) AS n_parents FROM parents GROUP BY key_column
)
SELECT child_table, key_column, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
    coalesce(sum(n) FILTER (orphan), 0)::BIGINT AS orphan_rows,
    count(*) FILTER (orphan) AS orphan_keys,
    coalesce(n_parents, 0) - count(*) FILTER (NOT orphan) AS childless_parents,
    coalesce(max(n), 0) AS max_rows_per_key
FROM links
LEFT JOIN fan_out USING (child_table, key_column)
LEFT JOIN parent_counts USING (key_column)
GROUP BY child_table, key_column, n_parents
