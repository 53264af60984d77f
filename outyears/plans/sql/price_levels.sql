-- Every vintage's series, rebased to its own year.
-- uses: compile_deflators
SELECT d.*, d."index" / nullif(own."index", 0) AS price_level
FROM compile_deflators d
LEFT JOIN compile_deflators own
    ON own.table_base_year = d.table_base_year AND own.fy = d.table_base_year
