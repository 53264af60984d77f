WITH named AS (
    SELECT agency_code, bureau_code, account_code, base_year, agency_name, bureau_name, account_name
    FROM ledger_lines
    QUALIFY line_id = min(line_id) OVER (
        PARTITION BY agency_code, bureau_code, account_code, base_year
    )
), runs AS (
    SELECT *, base_year - row_number() OVER (
        PARTITION BY agency_code, bureau_code, account_code, agency_name, bureau_name, account_name
        ORDER BY base_year
    ) AS run
    FROM named
)
SELECT agency_code, bureau_code, account_code, min(base_year) AS valid_from,
    max(base_year) AS valid_to, agency_name, bureau_name, account_name,
    max(base_year) = 2022 AS is_current
FROM runs
GROUP BY agency_code, bureau_code, account_code, agency_name, bureau_name, account_name, run
