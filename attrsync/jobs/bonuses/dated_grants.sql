-- Grants with a username and a readable start.
-- uses: typed_bonuses
SELECT username, tag_name, insert_date, starts_at, max(expires_at) AS last_expiry,
       count(*) FILTER (is_bonus_claimed = 1) > 0 AS claimed
FROM typed_bonuses
WHERE username IS NOT NULL AND starts_at IS NOT NULL
GROUP BY ALL
