-- uses: current_outlays, current_prices
WITH deflated AS (
    SELECT *, amount / nullif(price_level, 0) AS real_amount
    FROM current_outlays
    LEFT JOIN current_prices USING (fy)
    WHERE amount <> 0
)
SELECT d.agency_code, d.bureau_code, d.account_code, d.fy, d.real_amount,
    d.real_amount / max(e.real_amount) FILTER (e.fy = d.fy - 1 AND e.real_amount > 0)
        AS growth_factor,
    avg(e.real_amount) AS mean_5y
FROM deflated d
JOIN deflated e ON e.account = d.account AND e.fy BETWEEN d.fy - 4 AND d.fy
GROUP BY d.agency_code, d.bureau_code, d.account_code, d.fy, d.real_amount
