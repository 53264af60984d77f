-- Every year cell with its line's function and labels.
-- uses: year_cells, classify_lines
SELECT c.* EXCLUDE (subfunction_code), l.* EXCLUDE (line_id, base_year, budget_type),
    CASE WHEN fy <= c.base_year - 2 THEN 'actual' WHEN fy < c.base_year THEN 'enacted'
        WHEN fy = c.base_year THEN 'PBR' ELSE 'FYDP' END AS enacted_category
FROM year_cells c
JOIN classify_lines l USING (line_id)
