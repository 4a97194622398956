-- uses: typed_bonuses
SELECT *, count(*) FILTER (claimed_count = 0) OVER (PARTITION BY username) AS account_unclaimed
FROM (
    SELECT username, tag_name, insert_date, count(*) AS active_rows,
           count(*) FILTER (is_bonus_claimed = 1) AS claimed_count, max(expires_at) AS expires_at
    FROM typed_bonuses
    WHERE starts_at < TIMESTAMPTZ '2024-04-10 12:00:00+00'
      AND typed_bonuses.expires_at > TIMESTAMPTZ '2024-04-10 12:00:00+00'
    GROUP BY ALL
)
