-- uses: callback_outcomes, unambiguous_customers
WITH last_deliveries AS (
    SELECT * FROM (SELECT *, unnest(customer_ids) AS wallet_username FROM receipts WHERE status_code IN (200, 202))
    QUALIFY row_number() OVER (PARTITION BY wallet_username ORDER BY sent_at DESC, request_id DESC, status_code) = 1
), owed AS (
    SELECT wallet_username, request_id, outcome
    FROM last_deliveries JOIN callback_outcomes USING (request_id, wallet_username)
    WHERE status_code = 202
      AND (outcome IN ('failed', 'rejected')
           OR outcome = 'unconfirmed' AND accepted_at <= TIMESTAMPTZ '2024-04-10 11:00:00+00')
), resent AS (
    SELECT ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1 AS batch_id, * EXCLUDE (n)
    FROM (SELECT *, count(*) OVER () AS n FROM unambiguous_customers SEMI JOIN owed USING (wallet_username))
)
SELECT owed.*,
       CASE WHEN batch_id IS NOT NULL THEN 'resent'
            WHEN wallet_username IN (SELECT wallet_username FROM attribute_snapshot) THEN 'held_back'
            ELSE 'ineligible' END AS action,
       resent.* EXCLUDE (wallet_username)
FROM owed LEFT JOIN resent USING (wallet_username)
