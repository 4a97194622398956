-- uses: eligibility_verdicts
SELECT wallet_username, min(playerid) AS playerid, count(DISTINCT known_customers.playerid) AS spellings
FROM eligibility_verdicts JOIN known_customers ON upper(trim(wallet_username, ' ')) = upper(trim(playerid, ' '))
WHERE verdict = 'unknown_to_crm'
GROUP BY wallet_username
