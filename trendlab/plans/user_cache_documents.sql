-- Every user as a cache key and a JSON document of its fields.
SELECT 'user:' || user_id AS cache_key, json_object('id', user_id, 'name', name, 'email', email)::VARCHAR AS payload
FROM app_users
