-- uses: labelled_cells
SELECT base_year, fy, sum(if(bea_category = 'Discretionary', amount, 0)) AS discretionary,
    sum(if(bca_revised_defense_category = 'BCA.defense', amount, 0)) AS defense,
    discretionary - defense AS non_defense,
    sum(if(bca_original_security_category = 'BCA.security', amount, 0)) AS security_tablewide,
    sum(if(security_category_rowwise = 'BCA.security', amount, 0)) AS security_rowwise,
    discretionary - security_rowwise AS non_security
FROM labelled_cells
WHERE budget_type = 'budget.authority' AND amount <> 0 AND fy >= base_year - 2
GROUP BY base_year, fy
