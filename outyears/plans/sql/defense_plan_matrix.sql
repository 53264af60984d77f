-- uses: nominal_facts, current_prices
SELECT base_year, agency_code, bureau_code, account_code,
    max(real_amount) FILTER (ahead = -2) AS actual, max(real_amount) FILTER (ahead = -1) AS enacted,
    max(real_amount) FILTER (ahead = 0) AS requested, max(real_amount) FILTER (ahead = 1) AS plan_1,
    max(real_amount) FILTER (ahead = 2) AS plan_2, max(real_amount) FILTER (ahead = 3) AS plan_3,
    max(real_amount) FILTER (ahead = 4) AS plan_4, max(real_amount) FILTER (ahead = 5) AS plan_5
FROM (
    SELECT base_year, agency_code, bureau_code, account_code, current_year_math AS ahead,
        sum(amount) / nullif(any_value(price_level), 0) AS real_amount
    FROM nominal_facts
    LEFT JOIN current_prices USING (fy)
    WHERE budget_type = 'budget.authority' AND function_code = '050'
        AND current_year_math BETWEEN -2 AND 5
    GROUP BY ALL
)
GROUP BY ALL
