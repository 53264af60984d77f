-- Pairs of accounts that bore a name which is not generic in their agency.
-- uses: coded_lines
WITH bearers AS (
    SELECT DISTINCT agency_code, name, node
    FROM coded_lines
    ANTI JOIN (
        SELECT agency_code, name FROM coded_lines
        GROUP BY agency_code, name, base_year
        HAVING count(DISTINCT node) > 1
    ) USING (agency_code, name)
)
SELECT a.node, b.node AS other FROM bearers a JOIN bearers b USING (agency_code, name)
