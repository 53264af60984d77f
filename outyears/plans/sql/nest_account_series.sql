-- uses: account_totals
SELECT budget_type, agency_code, bureau_code, account_code, count(*)::INTEGER AS release_count,
    list({base_year: base_year, figures: coalesce(figures, [])} ORDER BY base_year) AS releases
FROM (
    SELECT budget_type, agency_code, bureau_code, account_code, base_year,
        list({fy: fy, amount: amount} ORDER BY fy) FILTER (amount <> 0) AS figures
    FROM account_totals
    GROUP BY ALL
)
GROUP BY ALL
