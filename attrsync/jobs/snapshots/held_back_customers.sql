-- uses: current_accounts
SELECT wallet_username, count(DISTINCT username) AS accounts,
       concat_ws(',',
           if(count(DISTINCT [bonuses_not_allowed]) > 1, 'bonuses_not_allowed', NULL),
           if(count(DISTINCT [has_reached_any_limit]) > 1, 'has_reached_any_limit', NULL),
           if(count(DISTINCT [number_of_unclaimed_active_bonuses]) > 1, 'number_of_unclaimed_active_bonuses', NULL),
           if(count(DISTINCT [group_type]) > 1, 'group_type', NULL)
       ) AS attributes
FROM current_accounts
WHERE contains(username, 'BETR')
GROUP BY wallet_username
HAVING attributes <> ''
