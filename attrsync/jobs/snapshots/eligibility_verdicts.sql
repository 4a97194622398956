SELECT username, wallet_username,
       CASE WHEN username IS NULL OR NOT contains(username, 'BETR') THEN 'other_brand'
            WHEN name = 'deleted:gdpr' THEN 'erased'
            WHEN name IS NULL THEN 'no_name'
            WHEN signup_date IS NULL THEN 'no_signup_date'
            WHEN signup_date >= TIMESTAMPTZ '2024-04-10 00:00:00+00' THEN 'too_new'
            WHEN wallet_username IN (SELECT playerid FROM known_customers) THEN 'eligible'
            ELSE 'unknown_to_crm' END AS verdict
FROM user_accounts
