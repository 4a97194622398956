-- The unambiguous snapshot rows of six hourly runs from 22:00, numbered from 0.
-- uses: typed_bonuses, newest_reviews
WITH runs AS (
    SELECT run, TIMESTAMPTZ '2024-04-10 22:00:00+00' + to_hours(run) AS as_of FROM range(6) t(run)
), unclaimed AS (
    SELECT run, username, count(*) AS grants
    FROM (
        SELECT run, username FROM runs JOIN typed_bonuses ON starts_at < as_of AND as_of < expires_at
        GROUP BY run, username, tag_name, insert_date HAVING count(*) FILTER (is_bonus_claimed = 1) = 0
    )
    GROUP BY ALL
), derived AS (
    SELECT DISTINCT run, wallet_username, if(a.bonuses_not_allowed, 'TRUE', 'FALSE') AS bonuses_not_allowed,
           has_reached_any_limit, coalesce(grants, 0) AS number_of_unclaimed_active_bonuses,
           coalesce(r.group_type, '-') AS group_type
    FROM runs
    JOIN user_accounts a ON (signup_date AT TIME ZONE 'UTC')::DATE < (as_of AT TIME ZONE 'UTC')::DATE
    LEFT JOIN newest_reviews r USING (username)
    LEFT JOIN unclaimed USING (run, username)
    WHERE contains(username, 'BETR') AND name <> 'deleted:gdpr'
      AND wallet_username IN (SELECT playerid FROM known_customers)
)
SELECT * FROM derived QUALIFY count(*) OVER (PARTITION BY run, wallet_username) = 1
