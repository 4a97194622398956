-- uses: feed_rows
SELECT *, NULL::TEXT AS status FROM feed_rows
UNION ALL BY NAME
SELECT * FROM sync_state s
WHERE NOT EXISTS (SELECT 1 FROM feed_rows f WHERE f.wallet_username IS NOT DISTINCT FROM s.wallet_username)
