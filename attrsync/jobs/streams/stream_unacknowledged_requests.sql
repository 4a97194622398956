SELECT a.request_id, a.run_time, a.run_time + INTERVAL 1 HOUR AS deadline, count(DISTINCT sent_at) AS attempts,
       max(sent_at) AS last_attempt
FROM request_archive a
LEFT JOIN receipts r ON r.request_id = a.request_id AND sent_at >= a.run_time AND sent_at < a.run_time + INTERVAL 1 HOUR
GROUP BY a.request_id, a.run_time
HAVING count(*) FILTER (status_code IN (200, 202)) = 0
