-- The snapshot rows of wallets that have only one distinct row.
-- uses: attribute_snapshot
SELECT * FROM (SELECT DISTINCT * FROM attribute_snapshot) QUALIFY count(*) OVER (PARTITION BY wallet_username) = 1
