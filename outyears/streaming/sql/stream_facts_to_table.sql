-- uses: nominal_facts, current_prices
SELECT line_id, budget_type, base_year, agency_code, bureau_code, account_code, function_code,
    enacted_category, national_defense_yes_or_no, bca_revised_defense_category, fy, amount,
    amount / nullif(price_level, 0) AS amount_deflated_gdp_2022
FROM nominal_facts
LEFT JOIN current_prices USING (fy)
