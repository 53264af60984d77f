-- uses: account_totals
SELECT *, enacted / nullif(requested, 0) AS enacted_ratio,
    actual / nullif(requested, 0) AS actual_ratio
FROM (
    SELECT budget_type, agency_code, bureau_code, account_code, fy,
        max(amount) FILTER (base_year = fy) AS requested,
        max(amount) FILTER (base_year = fy + 1) AS enacted,
        max(amount) FILTER (base_year = fy + 2) AS actual
    FROM account_totals
    WHERE fy BETWEEN 2008 AND 2020
    GROUP BY ALL
)
WHERE requested <> 0 OR enacted <> 0 OR actual <> 0
