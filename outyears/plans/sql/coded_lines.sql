-- Lines that have all three codes, with the lowest line of their account.
-- uses: named_lines
SELECT *, min(line_id) OVER (PARTITION BY agency_code, bureau_code, account_code) AS node
FROM named_lines
WHERE agency_code || bureau_code || account_code IS NOT NULL
