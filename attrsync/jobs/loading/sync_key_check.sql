-- uses: attribute_snapshot, untagged_state, feed_rows
SELECT source, wallet_username,
       CASE WHEN wallet_username IS NULL THEN 'null_key' WHEN variants > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
       row_count, variants
FROM (
    SELECT source, wallet_username, count(*) AS row_count, count(DISTINCT pooled) AS variants
    FROM (
        SELECT 'snapshot' AS source, * FROM attribute_snapshot
        UNION ALL SELECT 'state', * FROM untagged_state
        UNION ALL SELECT 'daily', * FROM feed_rows
    ) pooled
    GROUP BY source, wallet_username
)
WHERE wallet_username IS NULL OR row_count > 1
