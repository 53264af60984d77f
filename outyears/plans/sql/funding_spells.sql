-- uses: account_totals
SELECT agency_code, bureau_code, account_code, min(fy) AS first_fy, max(fy) AS last_fy,
    sum(amount) AS amount, first(fy ORDER BY amount DESC, fy) AS peak_fy,
    min(fy) - 1 - lag(max(fy)) OVER (
        PARTITION BY agency_code, bureau_code, account_code ORDER BY min(fy)
    ) AS pause_years
FROM (
    SELECT *, count(*) FILTER (amount <= 0) OVER (PARTITION BY account ORDER BY fy) AS spell
    FROM account_totals
    WHERE budget_type = 'budget.authority' AND base_year = 2022
)
WHERE amount > 0
GROUP BY agency_code, bureau_code, account_code, spell
