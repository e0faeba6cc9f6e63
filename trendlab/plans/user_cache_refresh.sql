-- The cache after serving the lookups: live entries, plus users answered from the table rewritten.
WITH live AS (
    SELECT cache_key, payload FROM user_cache WHERE cached_at + INTERVAL 60 SECOND > TIMESTAMP '2024-03-01 12:00:00' AND COALESCE(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)
), served AS (
    SELECT l.lookup_id, l.user_id,
           CASE WHEN c.cache_key IS NOT NULL THEN 'cache' WHEN a.user_id IS NOT NULL THEN 'base' ELSE 'missing' END AS source,
           CASE WHEN c.cache_key IS NOT NULL THEN CASE WHEN json_type(c.payload, '$.name') = 'VARCHAR' THEN json_extract_string(c.payload, '$.name') END
                WHEN a.user_id IS NOT NULL THEN a.name END AS name,
           CASE WHEN c.cache_key IS NOT NULL THEN CASE WHEN json_type(c.payload, '$.email') = 'VARCHAR' THEN json_extract_string(c.payload, '$.email') END
                WHEN a.user_id IS NOT NULL THEN a.email END AS email
    FROM user_lookups l
    LEFT JOIN live c ON c.cache_key = 'user:' || l.user_id
    LEFT JOIN app_users a ON a.user_id = l.user_id
), fresh AS (
    SELECT DISTINCT 'user:' || a.user_id AS cache_key,
           json_object('id', a.user_id, 'name', a.name, 'email', a.email)::VARCHAR AS payload,
           TIMESTAMP '2024-03-01 12:00:00' AS cached_at
    FROM served s JOIN app_users a ON a.user_id = s.user_id WHERE s.source = 'base'
)
SELECT cache_key, payload, cached_at FROM fresh
UNION ALL
SELECT cache_key, payload, cached_at FROM user_cache
WHERE cached_at + INTERVAL 60 SECOND > TIMESTAMP '2024-03-01 12:00:00' AND cache_key NOT IN (SELECT cache_key FROM fresh)
