-- Silver customer names that still begin or end with Unicode white space.
SELECT 'firstname' AS column_name,
       count(*) FILTER (WHERE regexp_matches(firstname, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS untrimmed,
       count(*) FILTER (WHERE firstname IS NULL) AS nulls
FROM silver_customers
UNION ALL
SELECT 'lastname',
       count(*) FILTER (WHERE regexp_matches(lastname, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')),
       count(*) FILTER (WHERE lastname IS NULL)
FROM silver_customers
