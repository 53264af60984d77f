-- uses: current_prices
SELECT fy, amount_gdp, "index" AS deflator_index_gdp_2012, price_level AS deflator_index_gdp_2022,
    amount_gdp / nullif("index", 0) AS amount_deflated_gdp_2012,
    amount_gdp / nullif(price_level, 0) AS amount_deflated_gdp_2022
FROM current_prices
