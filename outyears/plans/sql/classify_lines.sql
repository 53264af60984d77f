-- uses: padded_functions
SELECT line_id, base_year, budget_type, subfunction_code, function_code, function_title,
    if(function_code = '050', 'yes', 'no') AS national_defense_yes_or_no,
    if(function_code = '050' AND discretionary, 'BCA.defense', 'BCA.non.defense')
        AS bca_revised_defense_category,
    if(listed AND bool_or(discretionary) OVER (PARTITION BY budget_type),
        'BCA.security', 'BCA.non.security') AS bca_original_security_category,
    if(listed AND discretionary, 'BCA.security', 'BCA.non.security') AS security_category_rowwise
FROM (
    SELECT *, bea_category = 'Discretionary' AS discretionary,
        agency_code IN ('007', '024', '029')
            OR bureau_name = 'National Nuclear Security Administration'
            OR account_name = 'Intelligence Community Management Account'
            OR function_code = '150' AS listed
    FROM (
        SELECT * REPLACE (
            repeat('0', 3 - length(subfunction_code)) || subfunction_code AS subfunction_code
        )
        FROM ledger_lines
    )
    LEFT JOIN padded_functions USING (subfunction_code)
)
