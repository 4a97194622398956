-- uses: untagged_state, feed_rows
SELECT *
FROM (SELECT *, 'state' AS origin FROM untagged_state UNION ALL SELECT *, 'daily' FROM feed_rows)
QUALIFY count(*) OVER (
    PARTITION BY wallet_username,
        bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
) = 1
