-- uses: labelled_cells
WITH requests AS (SELECT * FROM labelled_cells WHERE fy = base_year)
SELECT a.line_id AS authority_line_id, o.line_id AS outlay_line_id, base_year, agency_code,
    bureau_code, account_code, a.amount AS authority, o.amount AS outlays
FROM requests a
JOIN requests o
    USING (base_year, agency_code, bureau_code, account_code, bea_category, subfunction_code)
WHERE a.budget_type = 'budget.authority' AND o.budget_type = 'outlays'
    AND abs(epoch_us(a.received_at) - epoch_us(o.received_at)) <= 720 * 3600 * 1e6
