-- uses: rows_to_send
SELECT * EXCLUDE (batch_id), true AS sent FROM rows_to_send
UNION ALL
SELECT *, false FROM untagged_state ANTI JOIN rows_to_send USING (wallet_username)
