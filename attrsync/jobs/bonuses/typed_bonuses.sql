-- Bonus rows with the instants of their readable dates.
SELECT bonuses.*,
       CASE WHEN regexp_full_match(insert_date, readable) THEN try_cast(insert_date AS TIMESTAMPTZ) END AS starts_at,
       CASE WHEN regexp_full_match(expiration_date, readable) THEN try_cast(expiration_date AS TIMESTAMPTZ) END
           AS expires_at
FROM bonuses,
     (SELECT '\d{4}-\d{1,2}-\d{1,2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z| UTC|[+-]\d\d:\d\d)?)?'
          AS readable)
