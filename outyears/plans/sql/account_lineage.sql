-- uses: coded_lines, tied_accounts
SELECT agency_code, bureau_code, account_code, lineage_id, lineage_size,
    min(base_year) AS first_vintage, max(base_year) AS last_vintage
FROM coded_lines
JOIN (
    SELECT node, min(other) AS lineage_id, count(*) AS lineage_size FROM tied_accounts GROUP BY ALL
) USING (node)
GROUP BY ALL
