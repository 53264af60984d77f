-- uses: account_totals
SELECT budget_type, agency_code, bureau_code, account_code, fy,
    arg_min(amount, base_year) AS first_amount, arg_max(amount, base_year) AS latest_amount,
    (count(*) FILTER (restated))::INTEGER AS restatement_count,
    max(base_year) FILTER (restated) AS last_restated_in
FROM (
    SELECT *, abs(
        amount - lag(amount) OVER (PARTITION BY budget_type, account, fy ORDER BY base_year)
    ) >= 1 AS restated
    FROM account_totals
    WHERE base_year >= fy + 2
)
GROUP BY ALL
HAVING bool_or(restated)
