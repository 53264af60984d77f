-- uses: labelled_cells
WITH labels AS (
    SELECT [agency_code, bureau_code, account_code] AS account, base_year, label_kind,
        min(label) AS label, sum(amount) AS amount
    FROM (
        SELECT *, unnest(['function', 'bea_category']) AS label_kind,
            unnest([function_code, bea_category]) AS label
        FROM labelled_cells
        WHERE budget_type = 'outlays' AND fy = base_year
    )
    GROUP BY ALL
    HAVING count(DISTINCT label) = 1
)
SELECT label_kind, later.base_year, earlier.label AS from_label, later.label AS to_label,
    count(*) AS account_count, sum(later.amount) AS amount
FROM labels later
JOIN labels earlier USING (account, label_kind)
WHERE earlier.base_year = later.base_year - 1 AND earlier.label <> later.label
GROUP BY ALL
