WITH pairs AS (
    SELECT s.wallet_username, f.wallet_username IS NULL AS alone,
           unnest(['bonuses_not_allowed', 'has_reached_any_limit', 'number_of_unclaimed_active_bonuses', 'group_type'])
               AS attribute,
           unnest([s.bonuses_not_allowed, s.has_reached_any_limit::TEXT, s.number_of_unclaimed_active_bonuses::TEXT,
                   s.group_type]) AS held,
           unnest([f.bonuses_not_allowed, f.has_reached_any_limit::TEXT, f.number_of_unclaimed_active_bonuses::TEXT,
                   f.group_type]) AS fed
    FROM sync_state s LEFT JOIN (SELECT DISTINCT * FROM daily_feed) f ON f.wallet_username = s.wallet_username
)
SELECT attribute,
       CASE WHEN alone THEN 'no_feed_row' WHEN fed IS NULL THEN 'feed_null' WHEN held IS NULL THEN 'state_null'
            WHEN held = fed THEN 'same' ELSE 'overridden' END AS effect,
       count(*) AS pairs, count(DISTINCT wallet_username) AS customers
FROM pairs
GROUP BY ALL
