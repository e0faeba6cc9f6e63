-- User rows for every looked-up id that exists.
SELECT user_id, name, email FROM app_users WHERE user_id IN (SELECT user_id FROM user_lookups)
