-- uses: year_cells, price_levels
SELECT base_year, c.fy, count(*) AS fact_count, sum(amount) AS amount,
    sum(amount / nullif(earlier.price_level, 0)) FILTER (base_year <= 2021) AS real_before,
    sum(amount / nullif(later.price_level, 0)) AS real_after
FROM year_cells c
LEFT JOIN price_levels earlier ON earlier.fy = c.fy AND earlier.table_base_year = 2021
LEFT JOIN price_levels later ON later.fy = c.fy AND later.table_base_year = 2022
WHERE budget_type = 'outlays' AND amount <> 0
GROUP BY ALL
