-- uses: nominal_facts
SELECT *,
    (rank() OVER (PARTITION BY base_year, function_code ORDER BY amount DESC))::INTEGER
        AS amount_rank,
    amount / sum(amount) OVER (PARTITION BY base_year, function_code) AS share_of_function
FROM (
    SELECT base_year, function_code, agency_code, bureau_code, account_code, sum(amount) AS amount
    FROM nominal_facts
    WHERE budget_type = 'budget.authority' AND fy = base_year
    GROUP BY ALL
)
WHERE amount > 0
QUALIFY amount_rank <= 10
