-- uses: change_set_resend_all
SELECT *, true AS sent FROM change_set_resend_all
UNION ALL BY NAME
SELECT *, false AS sent FROM sync_state ANTI JOIN change_set_resend_all USING (wallet_username)
