-- uses: account_totals
SELECT *, CASE WHEN old_amount = 0 THEN 'added' WHEN new_amount = 0 THEN 'removed' ELSE 'revised' END
    AS change_kind
FROM (
    SELECT budget_type, base_year + age AS base_year, agency_code, bureau_code, account_code, fy,
        sum(if(age = 1, amount, 0)) AS old_amount, sum(if(age = 0, amount, 0)) AS new_amount
    FROM (SELECT *, unnest([0, 1]) AS age FROM account_totals)
    GROUP BY ALL
)
WHERE base_year BETWEEN 2009 AND 2022 AND abs(new_amount - old_amount) >= 1
