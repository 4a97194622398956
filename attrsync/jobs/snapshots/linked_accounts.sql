WITH RECURSIVE links AS (
    SELECT DISTINCT username, wallet_username FROM user_accounts WHERE wallet_username IS NOT NULL
), reach(wallet_username, reached) AS (
    SELECT DISTINCT wallet_username, wallet_username FROM links
    UNION
    SELECT reach.wallet_username, there.wallet_username
    FROM reach JOIN links here ON here.wallet_username = reached JOIN links there USING (username)
), members AS (
    SELECT wallet_username, min(reached) AS cluster_id FROM reach GROUP BY ALL
)
SELECT wallet_username, cluster_id, wallets, usernames
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT wallet_username) AS wallets, count(DISTINCT username) AS usernames
    FROM members JOIN links USING (wallet_username) GROUP BY ALL
) USING (cluster_id)
