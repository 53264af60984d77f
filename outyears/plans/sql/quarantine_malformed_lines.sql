-- uses: classify_lines
SELECT line_id, l.base_year, l.budget_type, list_filter([
    if(regexp_full_match(account_code, '[0-9]+'), NULL, 'account_code'),
    if(regexp_full_match(agency_code, '[0-9]{3}'), NULL, 'agency_code'),
    if(bea_category IN ('Discretionary', 'Mandatory', 'Net interest'), NULL, 'bea_category'),
    if(regexp_full_match(bureau_code, '[0-9]+'), NULL, 'bureau_code'),
    if(on_or_off_budget IN ('On-budget', 'Off-budget'), NULL, 'on_or_off_budget'),
    if(function_code IS NOT NULL, NULL, 'subfunction_code')
], lambda rule: rule IS NOT NULL) AS broken_rules
FROM ledger_lines l
JOIN classify_lines USING (line_id)
WHERE len(broken_rules) > 0
