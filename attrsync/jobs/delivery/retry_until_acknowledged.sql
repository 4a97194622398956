-- uses: change_batches
WITH RECURSIVE tries(wallet_username, attempts, batch_id) AS (
    SELECT wallet_username, 1, batch_id FROM change_batches
    UNION ALL
    SELECT wallet_username, attempts + 1, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1
    FROM (SELECT *, count(*) OVER () AS n FROM tries WHERE (batch_id + attempts) % 2 = 1)
)
SELECT * FROM tries WHERE (batch_id + attempts) % 2 = 0
