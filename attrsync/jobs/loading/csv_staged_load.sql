SELECT username, wallet_username, name, signup_date, bonuses_not_allowed, has_reached_any_limit FROM user_accounts
