-- uses: year_cells
WITH padded AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(agency_code, '[0-9]{1,2}')
        THEN lpad(agency_code, 3, '0') ELSE agency_code END AS agency_code)
    FROM ledger_lines
), kept AS (
    SELECT * EXCLUDE (line_id, received_at), min(line_id) AS line_id FROM padded GROUP BY ALL
), totals AS (
    SELECT kept.budget_type, kept.base_year, fy,
        [kept.agency_code, kept.bureau_code, kept.account_code] AS account, sum(amount) AS total,
        first(line_id ORDER BY abs(amount) DESC, line_id) AS largest_line,
        first(amount ORDER BY abs(amount) DESC, line_id) AS largest
    FROM kept JOIN year_cells USING (line_id)
    GROUP BY ALL
)
SELECT line_id, base_year, budget_type, 'padded' AS change_kind, 'agency_code' AS column_name,
    0::DOUBLE AS amount_change
FROM ledger_lines
WHERE regexp_full_match(agency_code, '[0-9]{1,2}')
UNION ALL
SELECT line_id, base_year, budget_type, 'dropped', NULL, 0 - sum(amount)
FROM year_cells ANTI JOIN kept USING (line_id)
GROUP BY line_id, base_year, budget_type
UNION ALL
SELECT largest_line, base_year, budget_type, 'rescaled', 'x' || fy, largest / 1000 - largest
FROM totals
WHERE total <> 0 AND base_year >= fy + 2
WINDOW reports AS (PARTITION BY budget_type, account, fy)
QUALIFY count(*) OVER reports >= 3 AND abs(total) >= 100 * median(abs(total)) OVER reports
