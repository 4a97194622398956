-- uses: archived_customers
WITH newest AS (
    SELECT customer_id AS wallet_username, run_time,
           [{RealFieldName: item -> '$.RealFieldName', Value: item -> '$.Value'} FOR item IN attributes] AS attributes
    FROM archived_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_time DESC, request_id DESC, customer_pos DESC) = 1
), customers AS (
    SELECT *, count(*) OVER () AS n
    FROM newest
    ANTI JOIN (SELECT unnest(customer_ids) AS listed, run_time FROM receipts WHERE status_code IN (200, 202)) r
        ON listed = wallet_username AND r.run_time >= newest.run_time
)
SELECT batch_id, count(*) AS customer_count,
       to_json({
           CustomerNewAttributesValuesList:
               list({CustomerID: wallet_username, Attributes: attributes} ORDER BY wallet_username),
           CallbackURL: 'https://example.invalid/callback'
       })::TEXT AS body
FROM (SELECT *, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1 AS batch_id FROM customers)
GROUP BY batch_id
