SELECT s.wallet_username,
       CASE WHEN s.bonuses_not_allowed IS NOT NULL
            THEN coalesce(f.bonuses_not_allowed, s.bonuses_not_allowed)
       END AS bonuses_not_allowed,
       CASE WHEN s.has_reached_any_limit IS NOT NULL
            THEN coalesce(f.has_reached_any_limit, s.has_reached_any_limit)
       END AS has_reached_any_limit,
       CASE WHEN s.number_of_unclaimed_active_bonuses IS NOT NULL
            THEN coalesce(f.number_of_unclaimed_active_bonuses, s.number_of_unclaimed_active_bonuses)
       END AS number_of_unclaimed_active_bonuses,
       CASE WHEN s.group_type IS NOT NULL
            THEN coalesce(f.group_type, s.group_type)
       END AS group_type
FROM sync_state s LEFT JOIN (SELECT DISTINCT * FROM daily_feed) f ON f.wallet_username = s.wallet_username
