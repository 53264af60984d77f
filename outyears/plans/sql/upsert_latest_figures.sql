-- uses: account_totals
SELECT budget_type, agency_code, bureau_code, account_code, fy, base_year, amount
FROM account_totals
QUALIFY base_year = max(base_year) OVER (PARTITION BY budget_type, account) AND amount <> 0
