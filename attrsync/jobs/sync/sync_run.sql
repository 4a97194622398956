-- uses: rows_to_send
SELECT TIMESTAMPTZ '2024-04-10 12:00:00+00' AS run_time,
       (SELECT count(*) FROM (FROM attribute_snapshot EXCEPT FROM unambiguous_customers)) AS held_back_rows,
       count(*) AS change_rows, count(*) AS acknowledged_rows, count(DISTINCT batch_id) AS requests,
       0::BIGINT AS failed_requests
FROM rows_to_send
