-- The archived requests whose bodies have the right shape, with their customers as a list of JSON objects.
WITH documents AS (
    SELECT request_id, run_time, if(json_valid(body), body, 'null')::JSON AS document FROM request_archive
), listed AS (
    SELECT *, json_extract(document, '$.CustomerNewAttributesValuesList[*]') AS customers
    FROM documents WHERE json_type(document, '$.CustomerNewAttributesValuesList') = 'ARRAY'
), entries AS (
    SELECT request_id, unnest(customers) AS customer FROM listed
), faults AS (
    SELECT request_id FROM entries
    WHERE (json_type(customer, '$.CustomerID') = 'VARCHAR' AND json_type(customer, '$.Attributes') = 'ARRAY')
        IS NOT TRUE
    UNION
    SELECT request_id FROM (SELECT request_id, unnest(json_extract(customer, '$.Attributes[*]')) AS item FROM entries)
    WHERE (json_type(item, '$.RealFieldName') = 'VARCHAR'
        AND json_type(item, '$.Value') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'NULL')) IS NOT TRUE
)
SELECT * FROM listed ANTI JOIN faults USING (request_id)
