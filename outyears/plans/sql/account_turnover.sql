WITH present AS (
    SELECT DISTINCT agency_code, bureau_code, account_code, base_year,
        min(base_year) OVER (PARTITION BY agency_code, bureau_code, account_code) AS since
    FROM ledger_lines
)
SELECT agency_code, base_year, count(*) FILTER (is_in AND was_in) AS continued,
    count(*) FILTER (base_year = since) AS opened,
    count(*) FILTER (NOT was_in AND base_year > since) AS returned,
    count(*) FILTER (NOT is_in) AS dropped
FROM (
    SELECT agency_code, bureau_code, account_code, since, base_year + age AS base_year,
        bool_or(age = 0) AS is_in, bool_or(age = 1) AS was_in
    FROM (SELECT *, unnest([0, 1]) AS age FROM present)
    GROUP BY ALL
)
WHERE base_year BETWEEN 2009 AND 2022
GROUP BY ALL
