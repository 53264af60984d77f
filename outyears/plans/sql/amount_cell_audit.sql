-- uses: year_cells
SELECT base_year, budget_type,
    CASE WHEN coalesce(cell, '') = '' THEN 'blank'
        ELSE CASE regexp_extract(cell, '-?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            WHEN '' THEN 'no_number' WHEN cell THEN 'clean' ELSE 'partial' END
    END AS cell_kind,
    count(*) AS cell_count, count(DISTINCT line_id) AS line_count, sum(amount) AS amount,
    min(line_id) AS first_line_id
FROM year_cells
GROUP BY ALL
