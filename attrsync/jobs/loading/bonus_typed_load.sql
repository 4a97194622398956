-- uses: typed_bonuses
SELECT *,
       CASE WHEN starts_at IS NULL THEN 'bad_start' WHEN expires_at IS NULL THEN 'bad_expiry' ELSE 'loaded' END
           AS verdict
FROM typed_bonuses
