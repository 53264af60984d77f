-- uses: nominal_facts, current_prices
SELECT base_year, crx_account, fy, count(*) AS fact_count, sum(amount) AS amount,
    sum(amount) / nullif(any_value(price_level), 0) AS real_amount
FROM (
    SELECT *, (SELECT min(crx_account) FROM title_crosswalk t WHERE t.bureau_name = f.bureau_name)
        AS crx_account
    FROM nominal_facts f
    WHERE budget_type = 'budget.authority' AND agency_code = '007' AND function_code = '050'
)
LEFT JOIN current_prices USING (fy)
GROUP BY base_year, crx_account, fy
