-- uses: current_outlays
SELECT fy, count(*) AS account_count, sum(amount) AS amount, median(amount) AS median_amount,
    sum((amount / whole) ** 2) AS hhi, sum((2 * i - n - 1) * amount) / any_value(n * whole) AS gini,
    min(n - i + 1) FILTER (5 * from_top >= 4 * whole) AS accounts_for_80pct
FROM (
    SELECT fy, amount, row_number() OVER ascending AS i, count(*) OVER (PARTITION BY fy) AS n,
        sum(amount) OVER (PARTITION BY fy) AS whole,
        sum(amount) OVER (ascending ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS from_top
    FROM current_outlays
    WHERE amount > 0
    WINDOW ascending AS (PARTITION BY fy ORDER BY amount, account)
)
GROUP BY fy
