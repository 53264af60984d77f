-- uses: ledger_all_vintages
SELECT * FROM ledger_all_vintages
WHERE national_defense_yes_or_no = 'yes' AND current_year_math >= -2
