-- The job counts its candidates exactly, so its result has no slack.
SELECT dimension, key_value, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY dimension)::BIGINT AS total_rows
FROM (
    SELECT 'username' AS dimension, username AS key_value FROM bonuses
    UNION ALL
    SELECT 'tag_name', tag_name FROM bonuses
)
WHERE key_value IS NOT NULL
GROUP BY dimension, key_value
QUALIFY estimated_rows * 1000 >= total_rows
