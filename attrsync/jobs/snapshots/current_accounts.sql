-- The accounts of any brand that pass the other rules at the run time, with everything derived for them.
-- uses: newest_reviews, active_grants
SELECT a.username, wallet_username, if(a.bonuses_not_allowed, 'TRUE', 'FALSE') AS bonuses_not_allowed,
       has_reached_any_limit, coalesce(account_unclaimed, 0) AS number_of_unclaimed_active_bonuses,
       coalesce(r.group_type, '-') AS group_type, email_type
FROM user_accounts a
LEFT JOIN newest_reviews r ON r.username = a.username
LEFT JOIN (SELECT DISTINCT username, account_unclaimed FROM active_grants) g ON g.username = a.username
WHERE name <> 'deleted:gdpr' AND signup_date < TIMESTAMPTZ '2024-04-10 00:00:00+00'
  AND wallet_username IN (SELECT playerid FROM known_customers)
