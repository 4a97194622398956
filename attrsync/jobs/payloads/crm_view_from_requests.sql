-- uses: last_crm_writes
SELECT customer_id AS wallet_username,
       max(value_text) FILTER (field_name = 'DO_NOT_ALLOW_BONUS' AND value_type = 'string') AS bonuses_not_allowed,
       (max(value_text) FILTER (field_name = 'HAS_REACHED_ANY_LIMIT' AND value_type = 'boolean'))::BOOLEAN
           AS has_reached_any_limit,
       (max(value_text) FILTER (field_name = 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES' AND value_type = 'integer'))::BIGINT
           AS number_of_unclaimed_active_bonuses,
       max(value_text) FILTER (field_name = 'UR_PLAYERS' AND value_type = 'string') AS group_type,
       max(applied_at) AS applied_at
FROM last_crm_writes
GROUP BY customer_id
