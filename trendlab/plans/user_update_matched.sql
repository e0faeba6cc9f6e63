-- Existing users with name and email from their latest valid request; nothing inserted.
WITH valid AS (
    SELECT * FROM user_updates WHERE name IS NOT NULL AND email IS NOT NULL
), last AS (
    SELECT user_id, name, email FROM (
        SELECT user_id, name, email,
               row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, update_id DESC) AS rn
        FROM valid)
    WHERE rn = 1
)
SELECT a.user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.name ELSE a.name END AS name,
       CASE WHEN l.user_id IS NOT NULL THEN l.email ELSE a.email END AS email,
       a.created_at
FROM app_users a LEFT JOIN last l ON l.user_id = a.user_id
