WITH observations AS (
    SELECT wallet_username, as_of,
           [bonuses_not_allowed, has_reached_any_limit::TEXT, number_of_unclaimed_active_bonuses::TEXT, group_type]
               AS held
    FROM snapshot_feed
    QUALIFY row_number() OVER (
        PARTITION BY wallet_username, as_of
        ORDER BY bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
    ) = 1
)
SELECT wallet_username, as_of,
       ['bonuses_not_allowed', 'has_reached_any_limit', 'number_of_unclaimed_active_bonuses', 'group_type'][i]
           AS attribute,
       lag(as_of) OVER earlier AS previous_as_of, lag(held[i]) OVER earlier AS old_value, held[i] AS new_value
FROM observations, range(1, 5) t(i)
WINDOW earlier AS (PARTITION BY wallet_username, i ORDER BY as_of)
QUALIFY previous_as_of IS NOT NULL AND old_value IS DISTINCT FROM new_value
