-- uses: hourly_sync, typed_bonuses
WITH later_unclaimed AS (
    SELECT username, count(*) AS grants
    FROM (
        SELECT username FROM typed_bonuses
        WHERE starts_at < TIMESTAMPTZ '2024-04-10 13:00:00+00' AND expires_at > TIMESTAMPTZ '2024-04-10 13:00:00+00'
        GROUP BY username, tag_name, insert_date HAVING count(*) FILTER (is_bonus_claimed = 1) = 0
    )
    GROUP BY username
), later_snapshot AS (
    SELECT DISTINCT wallet_username, bonuses_not_allowed, has_reached_any_limit,
           coalesce(grants, 0) AS number_of_unclaimed_active_bonuses, group_type
    FROM current_accounts LEFT JOIN later_unclaimed USING (username)
    WHERE contains(username, 'BETR')
), later_changes AS (
    (FROM later_snapshot QUALIFY count(*) OVER (PARTITION BY wallet_username) = 1)
    EXCEPT SELECT * EXCLUDE (sent) FROM hourly_sync
)
SELECT 'log' AS table_role, *, TIMESTAMPTZ '2024-04-10 13:00:00+00' AS update_time FROM later_changes
UNION ALL SELECT 'log', * EXCLUDE (sent), TIMESTAMPTZ '2024-04-10 12:00:00+00' FROM hourly_sync WHERE sent
UNION ALL SELECT unnest(['changes', 'state']), *, NULL FROM later_changes
UNION ALL SELECT 'state', * EXCLUDE (sent), NULL FROM hourly_sync ANTI JOIN later_changes USING (wallet_username)
UNION ALL BY NAME SELECT 'log' AS table_role, * EXCLUDE (status) FROM audit_log
