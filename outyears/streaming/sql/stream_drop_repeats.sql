-- uses: distinct_lines
SELECT base_year, budget_type, agency_code, bureau_code, account_code, subfunction_code, amount
FROM distinct_lines
