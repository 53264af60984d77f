-- uses: nominal_facts, price_levels, current_prices
SELECT t.*, amount / nullif(own.price_level, 0) AS real_then,
    amount / nullif(latest."index" / nullif(base."index", 0), 0) AS real_now
FROM (
    SELECT base_year, function_code, fy, sum(amount) AS amount
    FROM nominal_facts
    WHERE budget_type = 'outlays'
    GROUP BY ALL
) t
LEFT JOIN price_levels own ON own.table_base_year = t.base_year AND own.fy = t.fy
LEFT JOIN current_prices latest ON latest.fy = t.fy
LEFT JOIN current_prices base ON base.fy = t.base_year
