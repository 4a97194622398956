-- uses: change_batches
WITH customers AS (
    SELECT wallet_username,
           [{RealFieldName: 'DO_NOT_ALLOW_BONUS', Value: to_json(v)}
            FOR v IN list_sort(list(bonuses_not_allowed))]
        || [{RealFieldName: 'HAS_REACHED_ANY_LIMIT', Value: to_json(v)}
            FOR v IN list_sort(list(has_reached_any_limit))]
        || [{RealFieldName: 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', Value: to_json(v)}
            FOR v IN list_sort(list(number_of_unclaimed_active_bonuses))]
        || [{RealFieldName: 'UR_PLAYERS', Value: to_json(v)}
            FOR v IN list_sort(list(group_type))] AS attributes
    FROM change_set
    GROUP BY wallet_username
)
SELECT batch_id, count(*) AS customer_count,
       to_json({
           CustomerNewAttributesValuesList:
               list({CustomerID: wallet_username, Attributes: attributes} ORDER BY wallet_username),
           CallbackURL: 'https://example.invalid/callback'
       })::TEXT AS body
FROM customers JOIN change_batches USING (wallet_username)
GROUP BY batch_id
