SELECT wallet_username AS CustomerID, 4 * count(*) AS attribute_count, to_json(
           [{RealFieldName: 'DO_NOT_ALLOW_BONUS', Value: to_json(v)}
            FOR v IN list_sort(list(bonuses_not_allowed))]
        || [{RealFieldName: 'HAS_REACHED_ANY_LIMIT', Value: to_json(v)}
            FOR v IN list_sort(list(has_reached_any_limit))]
        || [{RealFieldName: 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', Value: to_json(v)}
            FOR v IN list_sort(list(number_of_unclaimed_active_bonuses))]
        || [{RealFieldName: 'UR_PLAYERS', Value: to_json(v)}
            FOR v IN list_sort(list(group_type))]
       )::TEXT AS Attributes
FROM daily_feed
WHERE wallet_username IS NOT NULL
GROUP BY wallet_username
