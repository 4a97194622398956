WITH coverage AS (
    SELECT wallet_username, update_time, count(sent_at) > 0 AS covered,
           count(*) FILTER (status_code IN (200, 202)) > 0 AS acknowledged
    FROM (SELECT DISTINCT wallet_username, update_time FROM audit_log)
    LEFT JOIN (
        SELECT unnest(customer_ids) AS wallet_username, run_time AS update_time, sent_at, status_code FROM receipts
    ) USING (wallet_username, update_time)
    GROUP BY ALL
), wallets AS (
    SELECT wallet_username, max(update_time) AS last_update,
           if(arg_max(covered, update_time), 'failed', 'no_receipt') AS reason,
           max(update_time) FILTER (acknowledged) AS last_acknowledged
    FROM coverage GROUP BY wallet_username HAVING NOT arg_max(acknowledged, update_time)
)
SELECT wallets.*, count(*) AS lost_sends
FROM wallets JOIN coverage USING (wallet_username)
WHERE last_acknowledged IS NULL OR update_time > last_acknowledged
GROUP BY ALL
