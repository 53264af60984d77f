-- uses: current_outlays
SELECT agency_code, bureau_code, account_code, fy, point_count, exp(slope) AS growth_factor,
    exp(intercept + slope * fy) AS forecast, amount AS official
FROM current_outlays
JOIN (
    SELECT account, count(*)::INTEGER AS point_count, regr_slope(ln(amount), fy) AS slope,
        regr_intercept(ln(amount), fy) AS intercept
    FROM current_outlays
    WHERE fy BETWEEN 2011 AND 2020 AND amount > 0
    GROUP BY ALL
) USING (account)
WHERE fy BETWEEN 2021 AND 2026 AND point_count >= 5
