-- uses: review_decisions
WITH awaited AS (
    SELECT *
    FROM (
        SELECT *, lead(reviewed_at) OVER (PARTITION BY username ORDER BY reviewed_at) AS next_at
        FROM review_decisions
    )
    JOIN (SELECT DISTINCT username, wallet_username FROM user_accounts) USING (username)
    WHERE reviewed_at BETWEEN (SELECT min(update_time) FROM audit_log) AND (SELECT max(update_time) FROM audit_log)
      AND wallet_username IN (SELECT wallet_username FROM audit_log)
)
SELECT a.username, a.wallet_username, a.reviewed_at, a.group_type, min(l.update_time) AS synced_at,
       (epoch_us(synced_at) - epoch_us(a.reviewed_at)) // 1000000 AS lag_seconds
FROM awaited a
LEFT JOIN audit_log l ON l.wallet_username = a.wallet_username AND l.group_type = a.group_type
    AND l.update_time >= a.reviewed_at AND l.update_time < coalesce(a.next_at, 'infinity')
GROUP BY a.username, a.wallet_username, a.reviewed_at, a.group_type
