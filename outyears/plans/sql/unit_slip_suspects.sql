-- uses: account_totals
SELECT budget_type, agency_code, bureau_code, account_code, fy, base_year, amount,
    median(abs(amount)) OVER reports AS typical_amount,
    (count(*) OVER reports)::INTEGER AS report_count
FROM account_totals
WHERE amount <> 0 AND base_year >= fy + 2
WINDOW reports AS (PARTITION BY budget_type, account, fy)
QUALIFY report_count >= 3
    AND (abs(amount) >= 100 * typical_amount OR 100 * abs(amount) <= typical_amount)
