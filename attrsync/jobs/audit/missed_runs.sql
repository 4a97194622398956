SELECT to_timestamp(3600 * (previous + 1)) AS gap_start, to_timestamp(3600 * covered) AS gap_end,
       covered - previous - 1 AS missed_hours, backlog_customers
FROM (
    SELECT epoch_us(update_time) // 3600000000 AS covered, lag(covered) OVER (ORDER BY covered) AS previous,
           count(DISTINCT wallet_username) AS backlog_customers
    FROM audit_log GROUP BY covered
)
WHERE missed_hours > 0
