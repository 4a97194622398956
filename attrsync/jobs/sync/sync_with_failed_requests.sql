-- uses: rows_to_send
SELECT * EXCLUDE (batch_id), 'acknowledged' AS delivery FROM rows_to_send WHERE batch_id % 5 IN (0, 2)
UNION ALL
SELECT s.*, if(batch_id IS NULL, 'not_sent', 'failed')
FROM untagged_state s LEFT JOIN rows_to_send USING (wallet_username)
WHERE batch_id IS NULL OR batch_id % 5 NOT IN (0, 2)
