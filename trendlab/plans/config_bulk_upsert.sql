-- The store after all effective set commands, the highest seq per key winning.
WITH raw AS (
    SELECT DISTINCT seq, op_code, config_key, config_value, issued_at FROM config_commands
), cmd AS (
    SELECT seq, issued_at, config_value,
           regexp_replace(op_code, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op_text,
           regexp_replace(config_key, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k,
           regexp_replace(config_value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v
    FROM raw
), last AS (
    SELECT k, v FROM (
        SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn
        FROM cmd WHERE op_text = '1' AND k <> '' AND v IS NOT NULL)
    WHERE rn = 1
)
SELECT COALESCE(l.k, e.config_key) AS config_key,
       CASE WHEN l.k IS NOT NULL THEN l.v ELSE e.config_value END AS config_value
FROM config_entries e FULL OUTER JOIN last l ON e.config_key = l.k
