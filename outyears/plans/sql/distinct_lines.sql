-- One row per set of identical lines, with the sum of one copy's years.
-- uses: year_cells
SELECT * EXCLUDE (line_id, received_at), min(line_id) AS first_line_id, count(*) AS copy_count
FROM ledger_lines
JOIN (SELECT line_id, sum(amount ORDER BY fy) AS amount FROM year_cells GROUP BY ALL) USING (line_id)
GROUP BY ALL
