-- Cached payloads decoded: object check, integer id, string name and email.
WITH c0 AS (SELECT cache_key, payload, COALESCE(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS valid FROM user_cache),
c AS (SELECT cache_key, valid, CASE WHEN valid THEN payload END AS payload FROM c0)
SELECT cache_key, valid,
       CASE WHEN valid AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END AS id,
       CASE WHEN valid AND json_type(payload, '$.name') = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS name,
       CASE WHEN valid AND json_type(payload, '$.email') = 'VARCHAR' THEN json_extract_string(payload, '$.email') END AS email
FROM c
