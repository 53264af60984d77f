-- uses: price_cells
SELECT row_id, table_base_year, fy,
    CASE WHEN a IS NULL OR c IS NULL THEN 'not_data'
        WHEN a = 'TQ' THEN 'quarter'
        WHEN fy IS NULL THEN 'bad_label'
        WHEN b IS NULL THEN 'no_gdp'
        WHEN "index" IS NULL OR "index" = 0 THEN 'bad_index'
        WHEN gdp IS NULL THEN 'bad_gdp'
        ELSE 'ok' END AS outcome
FROM price_cells
