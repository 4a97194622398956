-- uses: logged_sends
SELECT * EXCLUDE (sends), lead(valid_from) OVER (PARTITION BY wallet_username ORDER BY version) AS valid_to, sends
FROM (
    SELECT wallet_username, version,
           bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type,
           min(update_time) AS valid_from, count(*) AS sends
    FROM (
        SELECT *, count(*) FILTER (held IS DISTINCT FROM held_before)
            OVER (PARTITION BY wallet_username ORDER BY update_time) AS version
        FROM logged_sends
    )
    GROUP BY ALL
)
