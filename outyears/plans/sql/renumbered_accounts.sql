-- uses: account_totals
WITH sides AS (
    SELECT base_year + age AS base_year, account, age,
        list((fy, amount) ORDER BY fy) FILTER (amount <> 0 AND fy <= base_year + age - 3) AS history
    FROM (SELECT *, unnest([0, 1]) AS age FROM account_totals WHERE budget_type = 'outlays')
    GROUP BY ALL
), movers AS (
    SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY base_year, account) = 1
), unrivalled AS (
    SELECT * FROM movers QUALIFY count(*) OVER (PARTITION BY base_year, history) = 2
)
SELECT base_year, leaver.account[1] AS old_agency_code, leaver.account[2] AS old_bureau_code,
    leaver.account[3] AS old_account_code, joiner.account[1] AS new_agency_code,
    joiner.account[2] AS new_bureau_code, joiner.account[3] AS new_account_code,
    len(history)::INTEGER AS matched_years
FROM unrivalled leaver
JOIN unrivalled joiner USING (base_year, history)
WHERE leaver.age = 1 AND joiner.age = 0 AND len(history) >= 3
