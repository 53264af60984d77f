-- The fact table of both budget types, before prices.
-- uses: labelled_cells
SELECT budget_type, base_year, function_code, function_title, subfunction_code, subfunction_title,
    agency_code, agency_name, bureau_code, bureau_name, account_code, account_name,
    treasury_agency_code, bea_category, on_or_off_budget, fy - base_year AS current_year_math,
    enacted_category, national_defense_yes_or_no, bca_revised_defense_category,
    bca_original_security_category, fy, amount, line_id, reporting_code, grant_split
FROM labelled_cells
WHERE amount <> 0
