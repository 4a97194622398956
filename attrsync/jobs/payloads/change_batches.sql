-- The batch of each wallet of the change set.
-- uses: change_set
SELECT wallet_username, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1 AS batch_id
FROM (SELECT wallet_username, count(*) OVER () AS n FROM change_set GROUP BY wallet_username)
