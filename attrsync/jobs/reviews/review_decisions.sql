-- One group per username and timestamp.
SELECT username, dwh_insert_timestamp AS reviewed_at, coalesce(min(group_type), '-') AS group_type
FROM reviews
WHERE username IS NOT NULL AND dwh_insert_timestamp IS NOT NULL
GROUP BY ALL
