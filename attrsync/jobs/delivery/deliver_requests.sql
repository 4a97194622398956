-- uses: change_batches
SELECT batch_id, count(*) AS customer_count, min(wallet_username) AS first_customer,
       max(wallet_username) AS last_customer, [200, 201, 202, 429, NULL, 500][batch_id % 6 + 1] AS status_code,
       CASE status_code WHEN 200 THEN 'success' WHEN 202 THEN 'accepted' ELSE 'error' END AS outcome
FROM change_batches
GROUP BY batch_id
