-- Outcome of each update request.
SELECT u.update_id, u.user_id,
       CASE WHEN u.name IS NULL OR u.email IS NULL THEN 'rejected'
            WHEN a.user_id IS NULL THEN 'missing' ELSE 'updated' END AS outcome
FROM user_updates u LEFT JOIN app_users a ON a.user_id = u.user_id
