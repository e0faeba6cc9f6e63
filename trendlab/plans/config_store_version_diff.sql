-- Keys whose value differs between the store before and after the command log.
WITH raw AS (
    SELECT DISTINCT seq, op_code, config_key, config_value, issued_at FROM config_commands
), cmd AS (
    SELECT seq, issued_at, config_value,
           regexp_replace(op_code, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op_text,
           regexp_replace(config_key, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k,
           regexp_replace(config_value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v
    FROM raw
), eff AS (
    SELECT * FROM cmd WHERE k <> '' AND ((op_text = '1' AND v IS NOT NULL) OR op_text = '3')
), last AS (
    SELECT k, op_text, v FROM (
        SELECT k, op_text, v, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM eff)
    WHERE rn = 1
), changed AS (
    SELECT COALESCE(l.k, e.config_key) AS config_key,
           CASE WHEN l.k IS NOT NULL THEN l.v ELSE e.config_value END AS config_value
    FROM config_entries e FULL OUTER JOIN last l ON e.config_key = l.k
    WHERE l.k IS NULL OR l.op_text = '1'
)
SELECT COALESCE(n.config_key, o.config_key) AS config_key,
       CASE WHEN o.config_key IS NULL THEN 'added' WHEN n.config_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.config_value AS old_value, n.config_value AS new_value
FROM config_entries o FULL OUTER JOIN changed n ON o.config_key = n.config_key
WHERE o.config_key IS NULL OR n.config_key IS NULL OR o.config_value IS DISTINCT FROM n.config_value
