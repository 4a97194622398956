-- One row per wallet and run, with its values and those of the wallet's previous send as lists of text.
SELECT *, lag(held) OVER (PARTITION BY wallet_username ORDER BY update_time) AS held_before
FROM (
    SELECT *, [bonuses_not_allowed, has_reached_any_limit::TEXT, number_of_unclaimed_active_bonuses::TEXT, group_type]
        AS held
    FROM audit_log
    QUALIFY row_number() OVER (
        PARTITION BY wallet_username, update_time
        ORDER BY bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
    ) = 1
)
