-- A wallet's first send is its first row that the initial state lacks; from then on, every change is sent.
-- uses: untagged_state
WITH usable AS (
    SELECT as_of, wallet_username,
           bonuses_not_allowed, has_reached_any_limit, number_of_unclaimed_active_bonuses, group_type
    FROM (SELECT DISTINCT * FROM snapshot_feed)
    QUALIFY count(*) OVER (PARTITION BY wallet_username, as_of) = 1
), first_sends AS (
    SELECT wallet_username, min(as_of) AS first_sent
    FROM (FROM usable EXCEPT FROM (SELECT DISTINCT as_of FROM usable), untagged_state)
    GROUP BY ALL
), sends AS (
    SELECT usable.*,
           [bonuses_not_allowed, has_reached_any_limit::TEXT, number_of_unclaimed_active_bonuses::TEXT, group_type]
               AS held
    FROM usable JOIN first_sends USING (wallet_username)
    WHERE as_of >= first_sent
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY wallet_username ORDER BY as_of)
)
SELECT * EXCLUDE (as_of, held), as_of AS synced_as_of
FROM sends QUALIFY as_of = max(as_of) OVER (PARTITION BY wallet_username)
UNION ALL
SELECT *, NULL FROM untagged_state ANTI JOIN first_sends USING (wallet_username)
