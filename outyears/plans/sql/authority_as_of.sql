-- uses: nominal_facts, price_levels
SELECT f.*, "index" AS deflator_index_gdp_2009, price_level AS deflator_index_gdp_2019,
    amount / nullif("index", 0) AS amount_deflated_gdp_2009,
    amount / nullif(price_level, 0) AS amount_deflated_gdp_2019
FROM nominal_facts f
LEFT JOIN price_levels p ON p.fy = f.fy AND p.table_base_year = 2019
WHERE budget_type = 'budget.authority' AND base_year <= 2019
