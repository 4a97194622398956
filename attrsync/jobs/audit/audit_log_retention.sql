SELECT DISTINCT *
FROM audit_log
QUALIFY update_time >= TIMESTAMPTZ '2024-04-03 00:00:00+00'
     OR update_time = max(update_time) FILTER (update_time < TIMESTAMPTZ '2024-04-03 00:00:00+00')
            OVER (PARTITION BY wallet_username)
