WITH records AS (
    SELECT update_time, wallet_username, count(DISTINCT account.username) AS accounts,
           count(dwh_insert_timestamp) AS recent_reviews, max(dwh_insert_timestamp) AS last_review
    FROM (SELECT TIMESTAMPTZ '2024-04-09 12:00:00+00' + to_hours(24 * day) AS update_time FROM range(2) t(day))
    CROSS JOIN (SELECT DISTINCT wallet_username, username FROM user_accounts) account
    LEFT JOIN (SELECT DISTINCT * FROM reviews) review
        ON review.username = account.username
        AND dwh_insert_timestamp >= update_time - to_hours(720) AND dwh_insert_timestamp < update_time
    WHERE wallet_username IN (SELECT playerid FROM known_customers)
    GROUP BY ALL
), sent AS (
    SELECT min(update_time) AS update_time, wallet_username, accounts, recent_reviews, last_review
    FROM records GROUP BY ALL
)
SELECT update_time, wallet_username,
       ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (PARTITION BY update_time ORDER BY wallet_username) - 1 AS batch_id,
       'accounts,RECENT_REVIEWS,last_review' AS fields, accounts, recent_reviews, last_review
FROM (SELECT *, count(*) OVER (PARTITION BY update_time) AS n FROM sent)
