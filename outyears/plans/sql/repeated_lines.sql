-- uses: distinct_lines
SELECT first_line_id, base_year, budget_type, agency_code, bureau_code, account_code, copy_count,
    (copy_count - 1) * amount AS surplus_amount
FROM distinct_lines
WHERE copy_count > 1
