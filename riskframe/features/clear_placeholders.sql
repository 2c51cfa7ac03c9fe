WITH cleared AS (
    SELECT COLUMNS('^(sk|amt|hour|nflag|rate|sellerplace|cnt)_.*$'),
        nullif(COLUMNS('^days_.*$'), 365243),
        nullif(nullif(COLUMNS('^(name|weekday|flag|code|channel|product)_.*$'), 'XNA'), 'XAP')
    FROM previous_application
)
SELECT COLUMNS('^(sk|nflag|name|weekday|flag|code|channel|product)_.*$'),
    CASE WHEN isfinite(COLUMNS('^(amt|hour|rate|sellerplace|cnt|days)_.*$'))
        THEN COLUMNS('^(amt|hour|rate|sellerplace|cnt|days)_.*$')
    END
FROM cleared
