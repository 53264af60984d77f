-- uses: labelled_cells, current_prices
SELECT base_year, budget_type, count(DISTINCT line_id) AS line_count,
    count(DISTINCT line_id) - count(DISTINCT line_id) FILTER (amount <> 0) AS empty_lines,
    count(*) FILTER (amount <> 0) AS fact_count,
    sum(greatest(amount, 0)) AS positive_amount, sum(least(amount, 0)) AS negative_amount,
    coalesce(sum(1000 * try_cast(replace(
        regexp_extract(tq, '-?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), ',', ''
    ) AS DOUBLE)) FILTER (fy = 2022), 0) AS quarter_amount,
    count(*) FILTER (amount <> 0 AND function_code IS NULL) AS unmatched_facts,
    count(*) FILTER (amount <> 0 AND coalesce("index", 0) = 0) AS undeflated_facts
FROM labelled_cells
LEFT JOIN current_prices USING (fy)
GROUP BY ALL
