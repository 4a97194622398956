SELECT playerid, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY playerid) - 1 AS position,
       count(*) OVER (PARTITION BY batch_id) AS batch_size
FROM (
    SELECT playerid, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY playerid) - 1 AS batch_id
    FROM (SELECT playerid, count(*) OVER () AS n FROM known_customers WHERE playerid IS NOT NULL GROUP BY playerid)
)
