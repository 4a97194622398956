-- uses: untagged_state
WITH restored AS (
    SELECT wallet_username, bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type,
           update_time
    FROM audit_log
    WHERE update_time <= TIMESTAMPTZ '2024-04-03 12:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY wallet_username ORDER BY update_time DESC,
            bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
    ) = 1
)
SELECT *, wallet_username IN (
    SELECT wallet_username FROM (SELECT * EXCLUDE (update_time) FROM restored EXCEPT FROM untagged_state)
) AS needs_resend
FROM restored
