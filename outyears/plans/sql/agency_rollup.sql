-- uses: year_cells
SELECT ['account', 'bureau', 'agency', 'total'][1 + height] AS code_level,
    agency_code, bureau_code, account_code, fy, fact_count, amount,
    if(height = 3, NULL, amount / nullif(sum(amount) OVER (
        PARTITION BY fy, height, if(height < 2, agency_code, ''), if(height < 1, bureau_code, '')
    ), 0)) AS share_of_parent
FROM (
    SELECT agency_code, bureau_code, account_code, fy, count(*) AS fact_count,
        sum(amount) AS amount, bit_count(grouping(agency_code, bureau_code, account_code)) AS height
    FROM year_cells
    WHERE budget_type = 'outlays' AND base_year = 2022 AND amount <> 0
    GROUP BY fy, ROLLUP (agency_code, bureau_code, account_code)
)
