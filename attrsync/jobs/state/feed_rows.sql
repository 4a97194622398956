-- The daily feed in the state's column order.
SELECT wallet_username, bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
FROM daily_feed
