-- The last acknowledged write of each wallet and field.
-- uses: parse_request_archive
SELECT *
FROM parse_request_archive
JOIN (SELECT request_id, max(sent_at) AS applied_at FROM receipts WHERE status_code IN (200, 202) GROUP BY ALL)
    USING (request_id)
WHERE field_name IN ('DO_NOT_ALLOW_BONUS', 'HAS_REACHED_ANY_LIMIT', 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', 'UR_PLAYERS')
QUALIFY row_number() OVER (
    PARTITION BY customer_id, field_name
    ORDER BY applied_at DESC, request_id DESC, customer_pos DESC, attribute_pos DESC
) = 1
