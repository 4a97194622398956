-- uses: crm_view_from_requests, last_crm_writes, untagged_state
SELECT wallet_username, attribute, state_value, crm_value
FROM (
    SELECT wallet_username,
           unnest(['bonuses_not_allowed', 'has_reached_any_limit', 'number_of_unclaimed_active_bonuses', 'group_type'])
               AS attribute,
           unnest(['DO_NOT_ALLOW_BONUS', 'HAS_REACHED_ANY_LIMIT', 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', 'UR_PLAYERS'])
               AS field,
           unnest([s.bonuses_not_allowed, s.has_reached_any_limit::TEXT, s.number_of_unclaimed_active_bonuses::TEXT,
                   s.group_type]) AS state_value,
           unnest([c.bonuses_not_allowed, c.has_reached_any_limit::TEXT, c.number_of_unclaimed_active_bonuses::TEXT,
                   c.group_type]) AS crm_value
    FROM crm_view_from_requests c
    JOIN (
        SELECT * FROM (SELECT DISTINCT * FROM untagged_state) QUALIFY count(*) OVER (PARTITION BY wallet_username) = 1
    ) s USING (wallet_username)
)
JOIN last_crm_writes ON customer_id = wallet_username AND field_name = field
ANTI JOIN (SELECT unnest(customer_ids) AS listed, sent_at FROM receipts WHERE status_code IN (200, 202))
    ON listed = wallet_username AND sent_at > applied_at
WHERE state_value IS DISTINCT FROM crm_value
