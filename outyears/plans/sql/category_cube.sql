-- uses: nominal_facts
SELECT budget_type, base_year, fy,
    grouping(bea_category, on_or_off_budget, national_defense_yes_or_no)::INTEGER AS rolled_up,
    bea_category, on_or_off_budget, national_defense_yes_or_no,
    count(*) AS fact_count, sum(amount) AS amount
FROM nominal_facts
GROUP BY budget_type, base_year, fy,
    CUBE (bea_category, on_or_off_budget, national_defense_yes_or_no)
