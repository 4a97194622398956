WITH entries AS (SELECT unnest(customer_ids) AS wallet_username FROM receipts)
SELECT wallet_username,
       (SELECT count(*) FROM sync_state t WHERE t.wallet_username = e.wallet_username) AS state_rows,
       (SELECT count(*) FROM daily_feed t WHERE t.wallet_username = e.wallet_username) AS daily_rows,
       (SELECT count(*) FROM audit_log t WHERE t.wallet_username = e.wallet_username) AS log_rows,
       (SELECT count(*) FROM entries t WHERE t.wallet_username = e.wallet_username) AS receipt_entries
FROM (SELECT DISTINCT wallet_username FROM user_accounts WHERE name = 'deleted:gdpr' AND wallet_username IS NOT NULL) e
