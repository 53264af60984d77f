-- uses: nominal_facts, current_prices
SELECT function_code, fy, amount, amount / nullif(price_level, 0) AS real_amount,
    amount / nullif(sum(amount) OVER (PARTITION BY fy), 0) AS share_of_outlays,
    amount / nullif(amount_gdp, 0) AS share_of_gdp
FROM (
    SELECT function_code, fy, sum(amount) AS amount
    FROM nominal_facts
    WHERE budget_type = 'outlays' AND base_year = 2022
    GROUP BY ALL
)
LEFT JOIN current_prices USING (fy)
