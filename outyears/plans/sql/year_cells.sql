-- Every line once per year column, with the raw cell and its dollars.
SELECT * EXCLUDE (year_column), year_column[2:]::INTEGER AS fy,
    1000 * coalesce(try_cast(replace(
        regexp_extract(cell, '-?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), ',', ''
    ) AS DOUBLE), 0) AS amount
FROM ledger_lines UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^x[0-9]{4}$')))
