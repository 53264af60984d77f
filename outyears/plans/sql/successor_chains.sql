-- uses: successor_paths
SELECT base_year, old_agency_code, old_bureau_code, old_account_code,
    reached[1] AS final_agency_code, reached[2] AS final_bureau_code,
    reached[3] AS final_account_code, reached_in AS final_base_year, hops
FROM successor_paths
QUALIFY hops = max(hops) OVER (
    PARTITION BY base_year, old_agency_code, old_bureau_code, old_account_code
)
