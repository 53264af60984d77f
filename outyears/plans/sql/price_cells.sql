-- The rows of the price sheets, trimmed and read as numbers where they can be.
SELECT *, if(regexp_full_match(digits, '[+-]?[0-9]+'), try_cast(digits AS INTEGER), NULL) AS fy,
    if(regexp_full_match(b, plain), try_cast(b AS DOUBLE), NULL) AS gdp,
    if(regexp_full_match(c, plain), try_cast(c AS DOUBLE), NULL) AS "index"
FROM (
    SELECT row_id, table_base_year,
        nullif(trim(col_a, ' ' || chr(9)), '') AS a,
        nullif(trim(col_b, ' ' || chr(9)), '') AS b,
        nullif(trim(col_c, ' ' || chr(9)), '') AS c,
        regexp_replace(a, '[^0-9].+', '') AS digits,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS plain
    FROM deflator_rows
)
