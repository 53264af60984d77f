-- uses: price_levels
WITH rebased AS (
    SELECT d.table_base_year, d.fy, d.price_level AS index_own_year,
        d."index" / nullif(common."index", 0) AS index_2000,
        d."index" / nullif(earlier."index", 0) AS inflation_factor
    FROM price_levels d
    LEFT JOIN price_levels common
        ON common.table_base_year = d.table_base_year AND common.fy = 2000
    LEFT JOIN price_levels earlier
        ON earlier.table_base_year = d.table_base_year AND earlier.fy = d.fy - 1
)
SELECT r.*, r.index_2000 / nullif(older.index_2000, 0) AS revision_factor
FROM rebased r
LEFT JOIN rebased older ON older.fy = r.fy AND older.table_base_year = r.table_base_year - 1
