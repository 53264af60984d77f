-- uses: account_totals
SELECT *, coalesce(10 * abs(requested - planned) > abs(planned), false) AS alert
FROM (
    SELECT budget_type, agency_code, bureau_code, account_code, max(base_year) AS latest_vintage,
        list(base_year ORDER BY base_year DESC)[2] AS previous_vintage,
        arg_max(amount, base_year) AS requested, list(amount ORDER BY base_year DESC)[2] AS planned
    FROM (
        SELECT * FROM account_totals
        QUALIFY fy = max(base_year) OVER (PARTITION BY budget_type, account)
    )
    GROUP BY ALL
)
