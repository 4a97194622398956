SELECT update_time, (update_time AT TIME ZONE 'Europe/Amsterdam')::DATE AS local_date,
       hour(update_time AT TIME ZONE 'Europe/Amsterdam')::INT AS local_hour, local_hour = 4 AS reconciles,
       count(*) AS logged_rows, count(DISTINCT wallet_username) AS customers
FROM audit_log
GROUP BY update_time
