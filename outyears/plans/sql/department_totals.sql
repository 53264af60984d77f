-- uses: year_cells
SELECT agency_code, department_code, fy, (
        SELECT min(name_of_agency) FROM department_codes d
        WHERE repeat('0', 3 - length(d.department_code)) || d.department_code = t.department_code
    ) AS name_of_agency,
    authority, outlays
FROM (
    SELECT agency_code, fy,
        repeat('0', 3 - length(treasury_agency_code)) || treasury_agency_code AS department_code,
        sum(if(budget_type = 'budget.authority', amount, 0)) AS authority,
        sum(if(budget_type = 'outlays', amount, 0)) AS outlays
    FROM year_cells
    WHERE base_year = 2022 AND amount <> 0
    GROUP BY ALL
) t
