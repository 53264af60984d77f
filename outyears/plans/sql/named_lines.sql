-- Each line's account name in the form used for matching.
SELECT line_id, base_year, agency_code, bureau_code, account_code, nullif(trim(regexp_replace(
    translate(account_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[ \t\r\n\x{a0}]+', ' ', 'g'
), ' '), '') AS name
FROM ledger_lines
