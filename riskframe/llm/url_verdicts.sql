WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), fallbacks(pattern, expression) AS (
    VALUES ('ads.*/', '[^/]*\.ads\.[^/]*/.*'), ('ads-*/', '[^/]*\.ads-[^/]*/.*'),
           ('*-track.*/', '[^/]*-track\.[^/]*/.*'), ('*casino*/', '[^/]*casino[^/]*/.*'),
           ('*/*wp-login.php', '.*/.*wp-login\.php.*'), ('*/*.exe$', '.*/.*\.exe'),
           ('*/*.zip$', '.*/.*\.zip')
), ruled AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM parts
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       pattern AS fallback_rule
FROM ruled
LEFT JOIN fallbacks ON rule IS NULL AND regexp_full_match('.' || host || path, expression, 's')
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern) = 1
