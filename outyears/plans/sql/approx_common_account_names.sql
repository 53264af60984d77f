-- uses: named_lines
SELECT name AS clean_name, count(*) AS line_count
FROM named_lines
WHERE name IS NOT NULL
GROUP BY name
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
