WITH releases AS (
    SELECT base_year::INTEGER AS base_year, budget_type,
        format('BUDGET-{}-DB-{}.', base_year, n) AS stem, if(base_year > 2018, 'xlsx', 'xls') AS ext
    FROM (
        SELECT range AS base_year, unnest(['budget.authority', 'outlays']) AS budget_type,
            unnest([1, 2]) AS n
        FROM range(2008, 2023)
    )
)
SELECT base_year, budget_type,
    format('https://archive.example/content/pkg/BUDGET-{}-DB/xls/{}{}', base_year, stem, ext)
        AS hyperlink,
    './Data/Raw/' || stem || ext AS file_name,
    count(DISTINCT file_path) AS path_count, max(fetched_at) AS last_fetched_at
FROM releases
LEFT JOIN ledger_workbooks ON split_part(file_path, '/', -1) = stem || 'xlsx'
GROUP BY ALL
