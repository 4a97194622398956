-- uses: typed_bonuses
WITH events AS (
    SELECT username, 'review' AS kind, dwh_insert_timestamp AS moment FROM reviews
    UNION ALL
    SELECT username, 'start', starts_at FROM typed_bonuses WHERE expires_at IS NOT NULL
    UNION ALL
    SELECT username, 'expiry', expires_at FROM typed_bonuses WHERE starts_at IS NOT NULL
), reasons AS (
    SELECT username, kind FROM events
    WHERE moment BETWEEN TIMESTAMPTZ '2024-04-09 12:00:00+00' AND TIMESTAMPTZ '2024-04-10 12:00:00+00'
    UNION ALL
    SELECT username, 'signup' FROM user_accounts WHERE (signup_date AT TIME ZONE 'UTC')::DATE = DATE '2024-04-09'
)
SELECT username, bool_or(kind = 'review') AS new_review, bool_or(kind = 'start') AS bonus_started,
       bool_or(kind = 'expiry') AS bonus_expired, bool_or(kind = 'signup') AS passed_cutoff
FROM reasons
WHERE contains(username, 'BETR') AND username IN (SELECT username FROM user_accounts)
GROUP BY username
