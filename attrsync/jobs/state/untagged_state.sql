-- The state without its origin tag.
SELECT wallet_username, bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
FROM sync_state
