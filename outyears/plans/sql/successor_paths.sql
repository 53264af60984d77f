-- Every stretch of every chain of renumberings.
-- uses: renumbered_accounts
SELECT base_year, old_agency_code, old_bureau_code, old_account_code,
    [new_agency_code, new_bureau_code, new_account_code] AS reached, base_year AS reached_in, 1 AS hops
FROM renumbered_accounts
UNION ALL
SELECT p.base_year, p.old_agency_code, p.old_bureau_code, p.old_account_code,
    arg_min([m.new_agency_code, m.new_bureau_code, m.new_account_code], m.base_year),
    min(m.base_year), hops + 1
FROM successor_paths p
JOIN renumbered_accounts m
    ON [m.old_agency_code, m.old_bureau_code, m.old_account_code] = reached
    AND m.base_year > reached_in
GROUP BY ALL
