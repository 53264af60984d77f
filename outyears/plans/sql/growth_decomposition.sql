-- uses: current_outlays, current_prices
SELECT agency_code, fy, sum(c - p) AS total_change, sum(p * (g - 1)) AS inflation,
    sum(if(p = 0, c, 0)) AS started, sum(if(c = 0, -p * g, 0)) AS ended,
    sum(if(p <> 0 AND c <> 0, c - p * g, 0)) AS continuing
FROM (
    SELECT later.agency_code, later.fy, earlier.amount AS p, later.amount AS c,
        later_price."index" / earlier_price."index" AS g
    FROM current_outlays later
    JOIN current_outlays earlier ON earlier.account = later.account AND earlier.fy = later.fy - 1
    JOIN current_prices later_price ON later_price.fy = later.fy AND later_price."index" <> 0
    JOIN current_prices earlier_price ON earlier_price.fy = earlier.fy AND earlier_price."index" <> 0
)
WHERE p <> 0 OR c <> 0
GROUP BY ALL
