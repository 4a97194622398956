WITH documents AS (
    SELECT 'user_accounts' AS table_name, to_json(t) AS document FROM user_accounts t
    UNION ALL SELECT 'known_customers', to_json(t) FROM known_customers t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
    UNION ALL SELECT 'bonuses', to_json(t) FROM bonuses t
    UNION ALL SELECT 'sync_state', to_json(t) FROM sync_state t
    UNION ALL SELECT 'daily_feed', to_json(t) FROM daily_feed t
), cells AS (
    SELECT table_name, column_name, document, json_extract_string(document, column_name) AS cell
    FROM information_schema.columns LEFT JOIN documents USING (table_name)
    WHERE table_name IN ('user_accounts', 'known_customers', 'reviews', 'bonuses', 'sync_state', 'daily_feed')
)
SELECT table_name, column_name, count(document) AS row_count, row_count - count(DISTINCT document) AS surplus_rows,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (cell = '' OR starts_with(cell, ' ') OR ends_with(cell, ' ')) AS untidy_count
FROM cells
GROUP BY table_name, column_name
