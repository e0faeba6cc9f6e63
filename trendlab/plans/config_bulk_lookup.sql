-- Every get command answered against the stored entries.
WITH raw AS (
    SELECT DISTINCT seq, op_code, config_key, config_value, issued_at FROM config_commands
), cmd AS (
    SELECT seq, issued_at, config_value,
           regexp_replace(op_code, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op_text,
           regexp_replace(config_key, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k,
           regexp_replace(config_value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v
    FROM raw
)
SELECT c.seq, c.k AS config_key,
       CASE WHEN c.k <> '' THEN e.config_value END AS config_value,
       (e.config_key IS NOT NULL AND c.k <> '') AS found
FROM cmd c LEFT JOIN config_entries e ON e.config_key = c.k
WHERE c.op_text = '2'
