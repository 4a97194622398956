-- uses: dated_grants
SELECT tag_name, date_trunc('week', starts_at AT TIME ZONE 'UTC')::DATE AS week_start,
       count(*) AS grants, count(DISTINCT username) AS accounts,
       count(*) FILTER (claimed) AS claimed_grants,
       count(*) FILTER (NOT claimed AND last_expiry > TIMESTAMPTZ '2024-04-10 12:00:00+00') AS open_grants,
       grants - claimed_grants - open_grants AS lapsed_grants,
       claimed_grants / grants AS claim_rate
FROM dated_grants
WHERE starts_at < TIMESTAMPTZ '2024-04-10 12:00:00+00'
GROUP BY tag_name, week_start
