-- uses: attribute_snapshot, untagged_state
WITH fresh AS (
    SELECT * FROM (SELECT DISTINCT * FROM attribute_snapshot) QUALIFY count(*) OVER (PARTITION BY wallet_username) = 1
), pairs AS (
    SELECT n.wallet_username, o.wallet_username IS NULL AS is_new,
           [o.bonuses_not_allowed, o.has_reached_any_limit::TEXT, o.number_of_unclaimed_active_bonuses::TEXT,
            o.group_type] AS old_values,
           [n.bonuses_not_allowed, n.has_reached_any_limit::TEXT, n.number_of_unclaimed_active_bonuses::TEXT,
            n.group_type] AS new_values
    FROM fresh n LEFT JOIN (SELECT DISTINCT * FROM untagged_state) o ON o.wallet_username = n.wallet_username
    QUALIFY count(*) OVER (PARTITION BY n.wallet_username) = 1
)
SELECT wallet_username,
       ['bonuses_not_allowed', 'has_reached_any_limit', 'number_of_unclaimed_active_bonuses', 'group_type'][i]
           AS attribute,
       old_values[i] AS old_value, new_values[i] AS new_value, is_new
FROM pairs, range(1, 5) t(i)
WHERE is_new OR old_value IS DISTINCT FROM new_value
