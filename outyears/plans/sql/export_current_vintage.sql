-- uses: ledger_all_vintages
SELECT * FROM ledger_all_vintages WHERE base_year = 2022
