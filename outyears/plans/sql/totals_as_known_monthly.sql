-- uses: year_cells
SELECT as_of::DATE AS as_of, agency_code,
    count(DISTINCT [bureau_code, account_code]) AS account_count, sum(amount) AS amount,
    max(base_year) AS newest_vintage
FROM (
    SELECT as_of, agency_code, bureau_code, account_code, base_year, amount
    FROM year_cells
    JOIN generate_series(TIMESTAMP '2007-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH) m(as_of)
        ON epoch_us(received_at) < epoch_us(as_of)
    WHERE budget_type = 'outlays' AND fy = 2015
    QUALIFY base_year = max(base_year) OVER (
        PARTITION BY as_of, agency_code, bureau_code, account_code
    )
)
GROUP BY ALL
