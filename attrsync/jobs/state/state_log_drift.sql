-- uses: untagged_state
WITH latest AS (
    SELECT wallet_username, bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type,
           update_time
    FROM audit_log QUALIFY update_time = max(update_time) OVER (PARTITION BY wallet_username)
), logged AS (
    SELECT * EXCLUDE (update_time) FROM latest
), one_sided AS (
    SELECT wallet_username, true AS from_log FROM (FROM logged EXCEPT FROM untagged_state)
    UNION ALL
    SELECT wallet_username, false FROM (FROM untagged_state EXCEPT FROM logged)
)
SELECT wallet_username, update_time AS last_update,
       if(wallet_username IN (SELECT wallet_username FROM sync_state), 'different', 'missing_in_state') AS problem,
       count(*) FILTER (from_log) AS only_in_log, count(*) FILTER (NOT from_log) AS only_in_state
FROM one_sided JOIN (SELECT DISTINCT wallet_username, update_time FROM latest) USING (wallet_username)
GROUP BY wallet_username, update_time
