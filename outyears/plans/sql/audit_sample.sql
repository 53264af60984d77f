-- uses: year_cells
SELECT line_id, base_year, budget_type, amount,
    len(list_filter(range(1, 101), lambda k:
        (2 * k - 1) * whole > 200 * (reach - abs(amount)) AND (2 * k - 1) * whole <= 200 * reach
    ))::INTEGER AS hits,
    hits * whole / 100 AS represented_amount
FROM (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY base_year, budget_type) AS whole,
        sum(abs(amount)) OVER (PARTITION BY base_year, budget_type ORDER BY line_id) AS reach
    FROM year_cells
    WHERE fy = base_year - 2
)
WHERE hits > 0
