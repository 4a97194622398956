-- The winning review version of every username.
SELECT username, group_type, email_type, dwh_insert_timestamp
FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY username ORDER BY dwh_insert_timestamp DESC NULLS LAST, group_type NULLS LAST, email_type NULLS LAST
) = 1
