-- The series that deflates all vintages.
-- uses: price_levels
SELECT fy, amount_gdp, "index", price_level FROM price_levels WHERE table_base_year = 2022
