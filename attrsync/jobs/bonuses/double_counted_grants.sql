-- uses: active_grants, current_accounts
SELECT username, tag_name, try_cast(insert_date AS TIMESTAMPTZ) AS starts_at, count(*) AS spellings,
       count(*) FILTER (claimed_count = 0) AS counted, counted - (sum(claimed_count) = 0)::INT AS overcount
FROM active_grants
WHERE username IN (SELECT username FROM current_accounts WHERE contains(username, 'BETR'))
GROUP BY username, tag_name, starts_at
HAVING overcount > 0
