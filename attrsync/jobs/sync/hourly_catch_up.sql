-- uses: overnight_snapshots, untagged_state
WITH sent_0 AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 0 EXCEPT FROM untagged_state),
state_0 AS (FROM sent_0 UNION ALL FROM untagged_state ANTI JOIN sent_0 USING (wallet_username)),
sent_1 AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 1 EXCEPT FROM state_0),
state_1 AS (FROM sent_1 UNION ALL FROM state_0 ANTI JOIN sent_1 USING (wallet_username)),
sent_2 AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 2 EXCEPT FROM state_1),
state_2 AS (FROM sent_2 UNION ALL FROM state_1 ANTI JOIN sent_2 USING (wallet_username)),
sent_3 AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 3 EXCEPT FROM state_2),
state_3 AS (FROM sent_3 UNION ALL FROM state_2 ANTI JOIN sent_3 USING (wallet_username)),
reconciled AS (
    SELECT s.wallet_username,
       CASE WHEN s.bonuses_not_allowed IS NOT NULL
            THEN coalesce(f.bonuses_not_allowed, s.bonuses_not_allowed)
       END AS bonuses_not_allowed,
       CASE WHEN s.has_reached_any_limit IS NOT NULL
            THEN coalesce(f.has_reached_any_limit, s.has_reached_any_limit)
       END AS has_reached_any_limit,
       CASE WHEN s.number_of_unclaimed_active_bonuses IS NOT NULL
            THEN coalesce(f.number_of_unclaimed_active_bonuses, s.number_of_unclaimed_active_bonuses)
       END AS number_of_unclaimed_active_bonuses,
       CASE WHEN s.group_type IS NOT NULL
            THEN coalesce(f.group_type, s.group_type)
       END AS group_type
    FROM state_3 s LEFT JOIN (SELECT DISTINCT * FROM daily_feed) f ON f.wallet_username = s.wallet_username
),
sent_4 AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 4 EXCEPT FROM reconciled),
state_4 AS (FROM sent_4 UNION ALL FROM reconciled ANTI JOIN sent_4 USING (wallet_username)),
sent_5 AS (SELECT * EXCLUDE (run) FROM overnight_snapshots WHERE run = 5 EXCEPT FROM state_4)
SELECT TIMESTAMPTZ '2024-04-10 22:00:00+00' AS update_time, * FROM sent_0
UNION ALL SELECT TIMESTAMPTZ '2024-04-10 23:00:00+00', * FROM sent_1
UNION ALL SELECT TIMESTAMPTZ '2024-04-11 00:00:00+00', * FROM sent_2
UNION ALL SELECT TIMESTAMPTZ '2024-04-11 01:00:00+00', * FROM sent_3
UNION ALL SELECT TIMESTAMPTZ '2024-04-11 02:00:00+00', * FROM sent_4
UNION ALL SELECT TIMESTAMPTZ '2024-04-11 03:00:00+00', * FROM sent_5
