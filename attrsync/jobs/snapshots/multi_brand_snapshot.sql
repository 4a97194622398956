-- uses: current_accounts
WITH branded AS (
    SELECT DISTINCT brand, current_accounts.* EXCLUDE (username, email_type)
    FROM current_accounts JOIN (VALUES ('BETR'), ('KZNO'), ('LTQA')) brands(brand) ON contains(username, brand)
), wallets AS (
    SELECT brand, wallet_username, count(*) OVER (PARTITION BY brand) AS n FROM branded GROUP BY brand, wallet_username
)
SELECT branded.*, batch_id
FROM branded
JOIN (
    SELECT *, ntile(if(n <= 1000, 1, n // 1000 + 1)) OVER (PARTITION BY brand ORDER BY wallet_username) - 1 AS batch_id
    FROM wallets
) USING (brand, wallet_username)
