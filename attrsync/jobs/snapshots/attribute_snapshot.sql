-- uses: current_accounts
SELECT * EXCLUDE (username, email_type) FROM current_accounts WHERE contains(username, 'BETR')
