SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (
    ORDER BY previous_application.sk_id_prev ROWS UNBOUNDED PRECEDING
)
FROM previous_application
