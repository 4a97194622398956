SELECT wallet_username, run_time AS stale_run, max(run_time) OVER (PARTITION BY wallet_username) AS overwritten_run,
       sent_at AS overwritten_at
FROM (SELECT unnest(customer_ids) AS wallet_username, run_time, sent_at FROM receipts WHERE status_code IN (200, 202))
WHERE wallet_username IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wallet_username ORDER BY sent_at DESC, run_time DESC) = 1
    AND stale_run < overwritten_run
