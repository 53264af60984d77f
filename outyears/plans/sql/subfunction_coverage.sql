-- uses: labelled_cells, padded_functions
SELECT subfunction_code,
    CASE WHEN function_code IS NULL THEN 'unlisted' WHEN lines IS NULL THEN 'unused'
        ELSE 'matched' END AS status,
    function_code, coalesce(lines, 0) AS line_count, first_vintage, last_vintage,
    coalesce(requested, 0) AS request_outlays
FROM (
    SELECT subfunction_code, count(*) AS lines, min(base_year) AS first_vintage,
        max(base_year) AS last_vintage,
        sum(amount) FILTER (base_year = 2022 AND budget_type = 'outlays') AS requested
    FROM labelled_cells
    WHERE fy = 2022
    GROUP BY ALL
)
FULL JOIN padded_functions USING (subfunction_code)
