-- Requests are numbered like the nodes of a binary tree, from 1 for the original batch.
WITH RECURSIVE wallets AS (
    SELECT wallet_username, count(*) FILTER (bonuses_not_allowed NOT IN ('TRUE', 'FALSE')) > 0 AS offends,
           count(*) OVER () AS n
    FROM daily_feed WHERE wallet_username IS NOT NULL GROUP BY wallet_username
), tries(wallet_username, offends, batch_id, attempts, request) AS (
    SELECT wallet_username, offends, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1,
           1, 1::BIGINT
    FROM wallets
    UNION ALL
    SELECT wallet_username, offends, batch_id, attempts + 1,
           2 * request + ntile(2) OVER (PARTITION BY batch_id, request ORDER BY wallet_username) - 1
    FROM tries
    WINDOW same_request AS (PARTITION BY batch_id, request)
    QUALIFY bool_or(offends) OVER same_request AND count(*) OVER same_request > 1
)
SELECT wallet_username, batch_id, max(attempts) AS attempts, NOT offends AS delivered FROM tries GROUP BY ALL
