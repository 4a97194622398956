-- One row per customer entry of a readable request.
-- uses: readable_requests
SELECT request_id, run_time, customer_pos, customer ->> '$.CustomerID' AS customer_id,
       json_extract(customer, '$.Attributes[*]') AS attributes
FROM (
    SELECT request_id, run_time, unnest(customers) AS customer, unnest(range(len(customers)))::INT AS customer_pos
    FROM readable_requests
)
