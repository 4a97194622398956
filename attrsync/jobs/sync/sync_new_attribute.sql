-- uses: current_accounts, untagged_state
WITH widened AS (
    SELECT *, NULL::TEXT AS email_type FROM untagged_state
), changes AS (
    SELECT * EXCLUDE (username) FROM current_accounts WHERE contains(username, 'BETR') EXCEPT FROM widened
)
SELECT *, true AS changed FROM changes
UNION ALL
SELECT *, false FROM widened ANTI JOIN changes USING (wallet_username)
