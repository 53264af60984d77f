-- Each account with every account that a chain of names leads to.
-- uses: coded_lines, name_ties
SELECT DISTINCT node, node AS other FROM coded_lines
UNION
SELECT reached.node, tie.other
FROM tied_accounts reached
JOIN name_ties tie ON tie.node = reached.other
