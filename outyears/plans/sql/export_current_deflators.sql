-- uses: compile_deflators
SELECT * EXCLUDE (amount_gdp) FROM compile_deflators WHERE table_base_year = 2022
