-- uses: logged_sends
SELECT update_time, count(*) AS customers, count(*) FILTER (held_before IS NULL) AS first_sends,
       count(held_before) FILTER (held IS DISTINCT FROM held_before) AS changed,
       count(*) FILTER (held IS NOT DISTINCT FROM held_before) AS unchanged, unchanged / customers AS unchanged_share
FROM logged_sends
GROUP BY update_time
