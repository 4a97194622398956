-- uses: review_decisions
WITH stays AS (
    SELECT * FROM review_decisions
    QUALIFY group_type IS DISTINCT FROM lag(group_type) OVER (PARTITION BY username ORDER BY reviewed_at)
), moves AS (
    SELECT username, group_type AS from_group, lead(group_type) OVER later AS to_group,
           (epoch_us(lead(reviewed_at) OVER later) - epoch_us(reviewed_at)) / 3600000000 AS stayed
    FROM stays
    WINDOW later AS (PARTITION BY username ORDER BY reviewed_at)
)
SELECT from_group, to_group, count(*) AS transitions, count(DISTINCT username) AS accounts,
       avg(stayed) AS mean_hours, median(stayed) AS median_hours
FROM moves
WHERE to_group IS NOT NULL
GROUP BY ALL
