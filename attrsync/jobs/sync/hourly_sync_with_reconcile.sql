-- uses: overnight_snapshots, reconcile_daily
WITH sent_rows AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 4 EXCEPT FROM reconcile_daily)
SELECT *, true AS sent FROM sent_rows
UNION ALL
SELECT *, false FROM reconcile_daily ANTI JOIN sent_rows USING (wallet_username)
