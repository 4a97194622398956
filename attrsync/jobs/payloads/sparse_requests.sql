-- uses: attribute_changes
WITH fields(place, attribute, field, is_text) AS (
    VALUES (1, 'bonuses_not_allowed', 'DO_NOT_ALLOW_BONUS', true),
           (2, 'has_reached_any_limit', 'HAS_REACHED_ANY_LIMIT', false),
           (3, 'number_of_unclaimed_active_bonuses', 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', false),
           (4, 'group_type', 'UR_PLAYERS', true)
), customers AS (
    SELECT wallet_username, count(*) OVER () AS n,
           list({RealFieldName: field, Value: if(is_text, to_json(new_value), json(new_value))} ORDER BY place)
               AS attributes
    FROM attribute_changes JOIN fields USING (attribute)
    GROUP BY wallet_username
)
SELECT batch_id, count(*) AS customer_count, sum(len(attributes))::BIGINT AS attribute_count,
       to_json({
           CustomerNewAttributesValuesList:
               list({CustomerID: wallet_username, Attributes: attributes} ORDER BY wallet_username),
           CallbackURL: 'https://example.invalid/callback'
       })::TEXT AS body
FROM (SELECT *, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1 AS batch_id FROM customers)
GROUP BY batch_id
