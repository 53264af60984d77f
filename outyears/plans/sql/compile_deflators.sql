-- uses: price_cells
SELECT table_base_year, fy, gdp * 1e9 AS amount_gdp, "index",
    CASE WHEN table_base_year <= 2010 THEN 2000 WHEN table_base_year <= 2014 THEN 2005
        WHEN table_base_year <= 2019 THEN 2009 ELSE 2012 END AS index_base_year
FROM price_cells
WHERE fy IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
