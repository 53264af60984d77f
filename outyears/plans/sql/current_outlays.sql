-- The account totals of the current outlays release.
-- uses: account_totals
SELECT * FROM account_totals WHERE budget_type = 'outlays' AND base_year = 2022
