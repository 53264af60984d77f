-- uses: nominal_facts, current_prices
SELECT f.*, "index" AS deflator_index_gdp_2012, price_level AS deflator_index_gdp_2022,
    amount / nullif("index", 0) AS amount_deflated_gdp_2012,
    amount / nullif(price_level, 0) AS amount_deflated_gdp_2022
FROM nominal_facts f
LEFT JOIN current_prices USING (fy)
WHERE budget_type = 'outlays'
