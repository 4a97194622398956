WITH requests AS (
    SELECT run_time, count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (status_code IN (200, 202)) AS acknowledged_requests,
           len(list_distinct(flatten(list(customer_ids)))) AS customers,
           len(list_distinct(flatten(list(if(status_code IN (200, 202), customer_ids, []))))) AS acknowledged_customers,
           max(elapsed_ms) AS max_elapsed_ms
    FROM receipts GROUP BY run_time
), pace AS (
    SELECT run_time, count(*) AS attempts, count(*) FILTER (gap < 2000000) AS hasty_attempts
    FROM (
        SELECT run_time, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY run_time ORDER BY sent_at) AS gap
        FROM (SELECT DISTINCT run_time, request_id, sent_at FROM receipts)
    )
    GROUP BY run_time
)
SELECT requests.* EXCLUDE (max_elapsed_ms), acknowledged_customers / nullif(customers, 0) AS delivered_share,
       attempts, hasty_attempts, max_elapsed_ms
FROM requests JOIN pace USING (run_time)
