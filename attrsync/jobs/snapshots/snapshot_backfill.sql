-- uses: typed_bonuses
WITH times AS (
    SELECT TIMESTAMPTZ '2024-04-04 12:00:00+00' + to_hours(24 * i) AS as_of FROM range(7) t(i)
), known_reviews AS (
    SELECT as_of, username, group_type
    FROM times JOIN reviews ON dwh_insert_timestamp <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, username ORDER BY dwh_insert_timestamp DESC, group_type NULLS LAST
    ) = 1
), unclaimed AS (
    SELECT as_of, username, count(*) AS grants
    FROM (
        SELECT as_of, username FROM times JOIN typed_bonuses ON starts_at < as_of AND as_of < expires_at
        GROUP BY as_of, username, tag_name, insert_date HAVING count(*) FILTER (is_bonus_claimed = 1) = 0
    )
    GROUP BY ALL
)
SELECT DISTINCT as_of, wallet_username, if(a.bonuses_not_allowed, 'TRUE', 'FALSE') AS bonuses_not_allowed,
       has_reached_any_limit, coalesce(grants, 0) AS number_of_unclaimed_active_bonuses,
       coalesce(r.group_type, '-') AS group_type
FROM times
JOIN user_accounts a ON (signup_date AT TIME ZONE 'UTC')::DATE < (as_of AT TIME ZONE 'UTC')::DATE
LEFT JOIN known_reviews r USING (as_of, username)
LEFT JOIN unclaimed USING (as_of, username)
WHERE contains(username, 'BETR') AND name <> 'deleted:gdpr'
  AND wallet_username IN (SELECT playerid FROM known_customers)
