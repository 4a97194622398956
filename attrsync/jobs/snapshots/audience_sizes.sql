-- uses: attribute_snapshot
SELECT grouping(bonuses_not_allowed, has_reached_any_limit, group_type)::INT AS rolled_up,
       bonuses_not_allowed, has_reached_any_limit, group_type,
       count(DISTINCT wallet_username) AS customers,
       count(DISTINCT wallet_username) FILTER (number_of_unclaimed_active_bonuses > 0) AS customers_with_bonus
FROM attribute_snapshot
GROUP BY CUBE (bonuses_not_allowed, has_reached_any_limit, group_type)
HAVING count(*) > 0
