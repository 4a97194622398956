-- uses: archived_customers
SELECT request_id, customer_pos, attribute_pos, customer_id, item ->> '$.RealFieldName' AS field_name,
       CASE json_type(item, '$.Value') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' ELSE 'integer' END AS value_type,
       item ->> '$.Value' AS value_text
FROM (
    SELECT request_id, customer_pos, customer_id, unnest(attributes) AS item,
           unnest(range(len(attributes)))::INT AS attribute_pos
    FROM archived_customers
)
