-- uses: unambiguous_customers
SELECT * EXCLUDE (n), ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (ORDER BY wallet_username) - 1 AS batch_id
FROM (SELECT *, count(*) OVER () AS n FROM unambiguous_customers)
