SELECT list_position + 2007 AS table_base_year, hyperlink,
    format('./Data/Raw/{}_tbl.10.1.{}', table_base_year, if(table_base_year > 2018, 'xlsx', 'xls'))
        AS file_name,
    CASE WHEN table_base_year <= 2010 THEN 2000 WHEN table_base_year <= 2014 THEN 2005
        WHEN table_base_year <= 2019 THEN 2009 ELSE 2012 END AS index_base_year,
    format('{}_tbl.10.1.xlsx', table_base_year)
        IN (SELECT split_part(file_path, '/', -1) FROM deflator_workbooks) AS delivered
FROM deflator_links
