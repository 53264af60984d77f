-- uses: account_totals
SELECT *, requested - enacted AS difference, if(requested > enacted, 'increase', 'cut') AS direction,
    (rank() OVER (
        PARTITION BY base_year, requested > enacted ORDER BY abs(requested - enacted) DESC
    ))::INTEGER AS move_rank,
    CASE WHEN enacted = 0 THEN 'start' WHEN requested = 0 THEN 'closure' ELSE 'change' END
        AS move_kind
FROM (
    SELECT base_year, agency_code, bureau_code, account_code,
        sum(amount) FILTER (fy = base_year - 1) AS enacted,
        sum(amount) FILTER (fy = base_year) AS requested
    FROM account_totals
    WHERE budget_type = 'budget.authority'
    GROUP BY ALL
)
WHERE requested <> enacted
QUALIFY move_rank <= 25
