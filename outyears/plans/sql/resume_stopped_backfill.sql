-- uses: year_cells
SELECT base_year, budget_type, fy, count(*) AS fact_count, sum(amount) AS amount,
    if((base_year, budget_type) < (2015, 'outlays'), 1, 2) AS run_no
FROM year_cells
WHERE amount <> 0
GROUP BY ALL
