-- uses: active_grants
SELECT username, count(*) AS active_grants, max(account_unclaimed) AS number_of_unclaimed_active_bonuses
FROM active_grants
WHERE username IS NOT NULL
GROUP BY username
