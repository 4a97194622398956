WITH accepted AS (
    SELECT request_id, min(sent_at) AS accepted_at, list_distinct(flatten(list(customer_ids))) AS wallets
    FROM receipts WHERE status_code = 202 GROUP BY request_id
), deciding AS (
    SELECT callbacks.* FROM callbacks JOIN accepted USING (request_id)
    WHERE processed IS NOT NULL AND received_at BETWEEN accepted_at AND TIMESTAMPTZ '2024-04-10 12:00:00+00'
    QUALIFY received_at = max(received_at) OVER (PARTITION BY request_id)
)
SELECT request_id, wallet_username, accepted_at, max(received_at) AS called_back_at,
       CASE WHEN called_back_at IS NULL THEN 'unconfirmed'
            WHEN NOT bool_and(processed) THEN 'failed'
            WHEN bool_or(list_contains(rejected_ids, wallet_username)) THEN 'rejected'
            ELSE 'applied' END AS outcome
FROM (SELECT request_id, accepted_at, unnest(wallets) AS wallet_username FROM accepted)
LEFT JOIN deciding USING (request_id)
GROUP BY request_id, wallet_username, accepted_at
