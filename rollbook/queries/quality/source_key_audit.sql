-- uses: census_rows
SELECT table_name, pseudocode, item_group, item_id, count(*) AS row_count, count(DISTINCT whole_row) AS versions
FROM census_rows whole_row
WHERE pseudocode IS NOT NULL
GROUP BY table_name, pseudocode, item_group, item_id
HAVING count(*) > 1
