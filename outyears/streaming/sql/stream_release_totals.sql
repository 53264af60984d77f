-- uses: labelled_cells
SELECT budget_type, base_year, function_code, fy, count(*) AS fact_count, sum(amount) AS amount,
    max(received_at) AS last_received_at
FROM labelled_cells
WHERE amount <> 0
GROUP BY ALL
