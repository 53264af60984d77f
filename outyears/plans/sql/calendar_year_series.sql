WITH cells AS (
    SELECT budget_type, base_year, agency_code, bureau_code, account_code, period,
        1000 * try_cast(replace(
            regexp_extract(cell, '-?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), ',', ''
        ) AS DOUBLE) AS dollars,
        try_cast(period[2:] AS INTEGER) AS fy,
        CASE WHEN period = 'tq' THEN 12 * 1976 + 6
             WHEN fy <= 1976 THEN 12 * fy - 6 ELSE 12 * fy - 3 END AS first_month,
        CASE WHEN period = 'tq' THEN 3 ELSE 12 END AS months
    FROM ledger_lines UNPIVOT (cell FOR period IN (COLUMNS('^(x[0-9]{4}|tq)$')))
), spanned AS (
    SELECT *, min(first_month) OVER one_release AS span_start,
        max(first_month + months) OVER one_release AS span_end
    FROM cells
    WHERE dollars <> 0
    WINDOW one_release AS (PARTITION BY budget_type, base_year)
), quarters AS (
    SELECT *, dollars * (3 / months) AS part,
        (unnest(range(first_month, first_month + months, 3)) // 12)::INTEGER AS calendar_year
    FROM spanned
)
SELECT budget_type, base_year, agency_code, bureau_code, account_code, calendar_year,
    sum(part) AS amount, coalesce(sum(part) FILTER (period = 'tq'), 0) AS quarter_amount,
    min(least(span_end, 12 * calendar_year + 12) - greatest(span_start, 12 * calendar_year))
        AS covered_months
FROM quarters
GROUP BY ALL
HAVING sum(part) <> 0
