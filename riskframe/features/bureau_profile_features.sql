WITH training_credits AS (
    FROM bureau SEMI JOIN application_train USING (sk_id_curr)
), seen AS (
    SELECT column_name, value FROM (
        UNPIVOT training_credits ON credit_active, credit_currency, credit_type
        INTO NAME column_name VALUE value)
    UNION
    SELECT 'status', status FROM bureau_balance SEMI JOIN training_credits USING (sk_id_bureau)
), known AS (
    SELECT column_name, value FROM seen WHERE value NOT IN ('XNA', 'XAP')
), vocabulary AS (
    SELECT
        coalesce(list(value ORDER BY value) FILTER (column_name = 'status'), []) AS statuses,
        coalesce(list(value ORDER BY value) FILTER (column_name = 'credit_active'), []) AS states,
        coalesce(list(value ORDER BY value) FILTER (column_name = 'credit_currency'), []) AS moneys,
        coalesce(list(value ORDER BY value) FILTER (column_name = 'credit_type'), []) AS kinds
    FROM known
), per_status AS (
    SELECT sk_id_bureau, coalesce(list_position(statuses, status) - 1, len(statuses))::INT AS code,
        count(*) AS n, min(months_balance) AS earliest, max(months_balance) AS latest
    FROM bureau_balance, vocabulary
    GROUP BY sk_id_bureau, code
), months AS (
    SELECT sk_id_bureau, min(earliest) AS months_balance_min, max(latest) AS months_balance_max,
        min(code) AS status_min, max(code) AS status_max,
        first(code ORDER BY n DESC, code) AS status_mode
    FROM per_status
    GROUP BY sk_id_bureau
), credits AS (
    SELECT *,
        row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_credit NULLS LAST, sk_id_bureau) AS place
    FROM bureau LEFT JOIN months USING (sk_id_bureau)
), filled AS (
    SELECT sk_id_curr, place,
        coalesce(list_position(states, credit_active) - 1, len(states))::INT AS credit_active,
        coalesce(list_position(moneys, credit_currency) - 1, len(moneys))::INT AS credit_currency,
        coalesce(list_position(kinds, credit_type) - 1, len(kinds))::INT AS credit_type,
        last_value(COLUMNS('^(days|amt|cnt|credit_day|months|status)_.*$') IGNORE NULLS)
            OVER (PARTITION BY sk_id_curr ORDER BY place ROWS UNBOUNDED PRECEDING)
    FROM credits, vocabulary
), counted AS (
    SELECT *,
        count(status_min) OVER (PARTITION BY sk_id_curr, status_min) AS n_min,
        count(status_max) OVER (PARTITION BY sk_id_curr, status_max) AS n_max,
        count(status_mode) OVER (PARTITION BY sk_id_curr, status_mode) AS n_mode
    FROM filled
)
SELECT sk_id_curr,
    count(*) AS count_bureau_credits,
    min(COLUMNS('^((days|amt|cnt|credit_day|months)_.*|status_min|status_mode)$')) AS "\0_min",
    max(COLUMNS('^((days|amt|cnt|credit_day|months)_.*|status_max|status_mode)$')) AS "\0_max",
    avg(COLUMNS('^(days|amt|cnt|credit_day)_.*$')) AS "\0_mean",
    var_samp(COLUMNS('^(days_credit|.*_overdue|cnt_.*|amt_credit_sum(_debt)?|amt_annuity)$')) AS "\0_var",
    first(status_min ORDER BY n_min DESC, status_min) AS status_min_mode,
    first(status_max ORDER BY n_max DESC, status_max) AS status_max_mode,
    first(status_mode ORDER BY n_mode DESC, status_mode) AS status_mode_mode,
    arg_max(COLUMNS('^credit_(active|currency|type)$'), place) AS "latest_\0"
FROM counted
GROUP BY sk_id_curr
