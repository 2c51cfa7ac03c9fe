WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw
    FROM bureau_csv_lines
), parsed AS (
    SELECT line_id, file_name,
        list_transform(raw, lambda field:
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS unquoted,
        list_transform(unquoted, lambda text:
            CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN text END) AS texts,
        line_text = '' OR unquoted[1] = 'SK_ID_BUREAU' AS skipped,
        len(raw) = 17 AND array_to_string(raw, ',') = line_text AS well_formed
    FROM split
), cells AS (
    SELECT file_name, unnest(range(1, 18))::INT AS position, unnest(texts) AS value
    FROM parsed
    WHERE well_formed AND NOT skipped
)
SELECT file_name, position,
    CASE
        WHEN NOT bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(value AS DOUBLE))) THEN 'string'
        WHEN count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) = count(*)
            THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS n_values,
    count(*) - count(value) AS n_missing
FROM cells
GROUP BY file_name, position
