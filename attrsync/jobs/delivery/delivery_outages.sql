WITH answered AS (SELECT DISTINCT sent_at FROM receipts WHERE status_code IN (200, 202))
SELECT min(failed.sent_at) AS started_at, answered.sent_at AS recovered_at, count(*) AS failed_attempts
FROM (SELECT DISTINCT request_id, sent_at, status_code FROM receipts ANTI JOIN answered USING (sent_at)) failed
ASOF LEFT JOIN answered ON failed.sent_at < answered.sent_at
GROUP BY recovered_at
