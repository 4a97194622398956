-- uses: active_grants
SELECT DISTINCT username, account_unclaimed AS number_of_unclaimed_active_bonuses
FROM active_grants
WHERE username IS NOT NULL
