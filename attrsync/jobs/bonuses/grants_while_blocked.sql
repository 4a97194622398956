-- uses: dated_grants
SELECT username, tag_name, insert_date, wallet_username, reported_at, barred, at_limit, claimed
FROM dated_grants
JOIN (SELECT DISTINCT username, wallet_username FROM user_accounts) USING (username)
JOIN (
    SELECT wallet_username, update_time AS reported_at,
           count(*) FILTER (bonuses_not_allowed = 'TRUE') > 0 AS barred,
           count(*) FILTER (has_reached_any_limit) > 0 AS at_limit
    FROM audit_log GROUP BY ALL
) USING (wallet_username)
WHERE reported_at <= starts_at
QUALIFY reported_at = max(reported_at) OVER (PARTITION BY username, tag_name, insert_date, wallet_username)
    AND (barred OR at_limit)
