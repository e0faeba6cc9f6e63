-- The cache without entries of existing users that have a valid update request.
SELECT cache_key, payload, cached_at FROM user_cache
WHERE cache_key NOT IN (
    SELECT 'user:' || u.user_id FROM user_updates u JOIN app_users a ON a.user_id = u.user_id
    WHERE u.name IS NOT NULL AND u.email IS NOT NULL)
