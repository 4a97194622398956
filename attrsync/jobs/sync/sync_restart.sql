-- uses: hourly_sync
SELECT wallet_username, count(*) FILTER (update_time IS NULL) AS state_rows, count(update_time) AS log_rows,
       max(update_time) AS last_update
FROM (
    SELECT wallet_username, update_time FROM audit_log
    UNION ALL
    SELECT wallet_username, TIMESTAMPTZ '2024-04-10 12:00:00+00' FROM hourly_sync WHERE sent
    UNION ALL
    SELECT wallet_username, NULL FROM hourly_sync
)
GROUP BY ALL
