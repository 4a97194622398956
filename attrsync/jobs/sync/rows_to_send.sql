-- What an hourly run sends, with the batch of each row.
-- uses: unambiguous_customers, untagged_state
SELECT * EXCLUDE (n), ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1 AS batch_id
FROM (SELECT *, count(*) OVER () AS n FROM (FROM unambiguous_customers EXCEPT FROM untagged_state))
