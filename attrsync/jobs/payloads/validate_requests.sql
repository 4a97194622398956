-- uses: parse_request_archive
WITH counted AS (
    SELECT request_id, len(r.customers) AS customer_entries,
           (SELECT count(DISTINCT customer_id) FROM archived_customers c WHERE c.request_id = r.request_id)
               AS customers,
           (SELECT count(*) FROM parse_request_archive p WHERE p.request_id = r.request_id AND field_name NOT IN (
               'DO_NOT_ALLOW_BONUS', 'HAS_REACHED_ANY_LIMIT', 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', 'UR_PLAYERS'
           )) AS unknown_fields,
           json_type(document, '$.CallbackURL') = 'VARCHAR' AND (document ->> '$.CallbackURL') <> '' AS has_callback
    FROM readable_requests r
)
SELECT request_id,
       CASE WHEN customer_entries IS NULL THEN 'unreadable' WHEN customer_entries = 0 THEN 'empty'
            WHEN customer_entries > 1000 THEN 'too_large' WHEN customers < customer_entries THEN 'repeated_customer'
            WHEN has_callback IS NOT TRUE THEN 'no_callback' WHEN unknown_fields > 0 THEN 'unknown_field'
            ELSE 'ok' END AS verdict,
       customer_entries, customers, unknown_fields
FROM request_archive LEFT JOIN counted USING (request_id)
