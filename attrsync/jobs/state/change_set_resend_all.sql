-- uses: attribute_snapshot
SELECT *, 'database' AS status FROM attribute_snapshot GROUP BY ALL HAVING count(*) = 1
