-- uses: change_set, change_set_resend_all
SELECT (SELECT count(*) FROM sync_state) AS state_rows,
       (SELECT count(*) FROM attribute_snapshot) AS snapshot_rows,
       count(*) AS change_rows,
       count(DISTINCT wallet_username) AS changed_customers,
       (SELECT count(DISTINCT wallet_username) FROM change_set ANTI JOIN sync_state USING (wallet_username))
           AS new_customers,
       (SELECT count(*) FROM change_set_resend_all) AS resend_all_rows,
       CASE WHEN changed_customers = 0 THEN 0
            WHEN changed_customers <= 1000 THEN 1
            ELSE changed_customers // 1000 + 1 END AS requests
FROM change_set
