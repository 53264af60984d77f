-- uses: account_totals
SELECT e.agency_code, e.fy - e.base_year AS horizon, count(*) AS pair_count,
    sum(e.amount) / sum(a.amount) AS bias_factor,
    sum(abs(e.amount - a.amount)) / sum(a.amount) AS weighted_error,
    median(e.amount / a.amount) AS median_ratio, count(*) FILTER (e.amount > a.amount) AS over_count
FROM account_totals e
JOIN account_totals a USING (budget_type, account, fy)
WHERE budget_type = 'outlays' AND e.fy - e.base_year >= -1 AND a.base_year = a.fy + 2
    AND e.amount > 0 AND a.amount > 0
GROUP BY ALL
