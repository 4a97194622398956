-- uses: change_set
SELECT *, NULL::TEXT AS status, TIMESTAMPTZ '2024-04-10 12:00:00+00' AS update_time FROM change_set
UNION ALL BY NAME
SELECT * FROM audit_log
