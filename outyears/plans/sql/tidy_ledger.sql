-- uses: year_cells
SELECT * EXCLUDE (received_at, tq, cell)
    REPLACE (repeat('0', 3 - length(subfunction_code)) || subfunction_code AS subfunction_code)
FROM year_cells
WHERE budget_type = 'outlays'
