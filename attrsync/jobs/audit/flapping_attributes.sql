-- uses: logged_sends
WITH moves AS (
    SELECT wallet_username, update_time,
           ['bonuses_not_allowed', 'has_reached_any_limit', 'number_of_unclaimed_active_bonuses', 'group_type'][i]
               AS attribute,
           held[i] IS NOT DISTINCT FROM lag(held_before[i]) OVER earlier
               AND update_time <= lag(update_time) OVER earlier + INTERVAL 3 HOURS AS reverses
    FROM logged_sends, range(1, 5) t(i)
    WHERE held_before IS NOT NULL AND held[i] IS DISTINCT FROM held_before[i]
    WINDOW earlier AS (PARTITION BY wallet_username, i ORDER BY update_time)
)
SELECT wallet_username, attribute, count(*) AS changes, count(*) FILTER (reverses) AS reversals,
       max(update_time) FILTER (reverses) AS last_reversal
FROM moves
GROUP BY ALL
HAVING reversals >= 3
