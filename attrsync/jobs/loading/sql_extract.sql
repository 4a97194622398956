SELECT wallet_username, count(DISTINCT username) AS accounts, count(dwh_insert_timestamp) AS recent_reviews,
       max(dwh_insert_timestamp) AS last_review
FROM (SELECT DISTINCT wallet_username, username FROM user_accounts)
LEFT JOIN (
    SELECT DISTINCT * FROM reviews
    WHERE dwh_insert_timestamp >= TIMESTAMPTZ '2024-03-11 12:00:00+00'
      AND dwh_insert_timestamp < TIMESTAMPTZ '2024-04-10 12:00:00+00'
) USING (username)
WHERE wallet_username IN (SELECT playerid FROM known_customers)
GROUP BY wallet_username
