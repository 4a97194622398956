-- Follows the active rows of each grant through time, then the unclaimed grants of each username.
-- uses: typed_bonuses
WITH valid AS (
    SELECT *, (is_bonus_claimed IS NOT DISTINCT FROM 1)::INT AS claim
    FROM typed_bonuses WHERE username IS NOT NULL AND starts_at < expires_at
), row_events AS (
    SELECT username, tag_name, insert_date, starts_at AS moment, 1 AS step, claim FROM valid
    UNION ALL
    SELECT username, tag_name, insert_date, expires_at, -1, -claim FROM valid
), grant_states AS (
    SELECT DISTINCT username, tag_name, insert_date, moment,
           (sum(step) OVER so_far > 0 AND sum(claim) OVER so_far = 0)::INT AS counts
    FROM row_events
    WINDOW so_far AS (PARTITION BY username, tag_name, insert_date ORDER BY moment)
), grant_events AS (
    SELECT username, moment,
           counts - lag(counts, 1, 0) OVER (PARTITION BY username, tag_name, insert_date ORDER BY moment) AS step
    FROM grant_states
), levels AS (
    SELECT DISTINCT username, moment, sum(step) OVER (PARTITION BY username ORDER BY moment)::BIGINT AS unclaimed
    FROM grant_events
), turns AS (
    SELECT * FROM levels QUALIFY unclaimed IS DISTINCT FROM lag(unclaimed) OVER (PARTITION BY username ORDER BY moment)
)
SELECT username, moment AS valid_from, lead(moment) OVER (PARTITION BY username ORDER BY moment) AS valid_to, unclaimed
FROM turns
QUALIFY unclaimed > 0
