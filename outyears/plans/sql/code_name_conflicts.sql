WITH named AS (
    SELECT 'agency' AS code_level, base_year, agency_code, NULL AS bureau_code,
        NULL AS account_code, agency_name AS name
    FROM ledger_lines WHERE agency_code IS NOT NULL
    UNION ALL
    SELECT 'bureau', base_year, agency_code, bureau_code, NULL, bureau_name
    FROM ledger_lines WHERE agency_code || bureau_code IS NOT NULL
    UNION ALL
    SELECT 'account', base_year, agency_code, bureau_code, account_code, account_name
    FROM ledger_lines WHERE agency_code || bureau_code || account_code IS NOT NULL
)
SELECT code_level, base_year, agency_code, bureau_code, account_code, count(*) AS name_count,
    first(name ORDER BY lines DESC, name) AS usual_name,
    (sum(lines) - max(lines))::BIGINT AS other_lines,
    count(DISTINCT regexp_replace(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n\x{a0}]', '', 'g'
    )) = 1 AS cosmetic
FROM (SELECT *, count(*) AS lines FROM named WHERE name IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
