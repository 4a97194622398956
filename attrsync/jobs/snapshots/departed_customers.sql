-- uses: eligibility_verdicts
SELECT wallet_username,
       CASE WHEN (wallet_username IN (SELECT wallet_username FROM user_accounts)) IS NOT TRUE THEN 'no_account'
            WHEN wallet_username IN (SELECT wallet_username FROM user_accounts WHERE name = 'deleted:gdpr')
                THEN 'erased'
            WHEN wallet_username IN (SELECT playerid FROM known_customers) THEN 'other'
            ELSE 'unknown_to_crm' END AS reason,
       state_rows
FROM (SELECT wallet_username, count(*) AS state_rows FROM sync_state WHERE wallet_username IS NOT NULL GROUP BY ALL)
ANTI JOIN (SELECT * FROM eligibility_verdicts WHERE verdict = 'eligible') USING (wallet_username)
