SELECT username, count(*) FILTER (is_review) AS review_rows, count(*) FILTER (NOT is_review) AS bonus_rows
FROM (SELECT username, true AS is_review FROM reviews UNION ALL SELECT username, false FROM bonuses)
ANTI JOIN user_accounts USING (username)
GROUP BY username
