SELECT CustomerID, RealFieldName, Value, if(Value IS NULL, 'null', kind) AS value_type
FROM (
    SELECT wallet_username AS CustomerID,
           unnest(['DO_NOT_ALLOW_BONUS', 'HAS_REACHED_ANY_LIMIT', 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', 'UR_PLAYERS',
                   'status']) AS RealFieldName,
           unnest([bonuses_not_allowed, has_reached_any_limit::TEXT, number_of_unclaimed_active_bonuses::TEXT,
                   group_type, status]) AS Value,
           unnest(['string', 'boolean', 'integer', 'string', 'string']) AS kind
    FROM sync_state
)
