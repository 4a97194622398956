SELECT request_id, count(*) AS attempts, count(*) FILTER ((status_code IN (200, 202)) IS NOT TRUE) AS errors,
       first(status_code ORDER BY sent_at DESC, status_code NULLS LAST) AS last_status,
       CASE last_status WHEN 200 THEN 'success' WHEN 202 THEN 'accepted' ELSE 'error' END AS last_outcome,
       min(sent_at) FILTER (status_code IN (200, 202)) AS acknowledged_at
FROM (SELECT DISTINCT request_id, sent_at, status_code FROM receipts)
GROUP BY request_id
