-- Every account's total per release and year, zeros included.
-- uses: year_cells
SELECT budget_type, base_year, agency_code, bureau_code, account_code, fy, sum(amount) AS amount,
    [agency_code, bureau_code, account_code] AS account
FROM year_cells
GROUP BY ALL
