-- uses: account_totals
SELECT *, authority - outlays AS gap,
    sum(authority - outlays) OVER (PARTITION BY agency_code, bureau_code, account_code ORDER BY fy)
        AS running_gap,
    if(authority > 0, outlays / authority, NULL) AS spent_ratio
FROM (
    SELECT agency_code, bureau_code, account_code, fy,
        sum(if(budget_type = 'budget.authority', amount, 0)) AS authority,
        sum(if(budget_type = 'outlays', amount, 0)) AS outlays
    FROM account_totals
    WHERE base_year = 2022 AND fy >= 1976 AND amount <> 0
    GROUP BY ALL
)
