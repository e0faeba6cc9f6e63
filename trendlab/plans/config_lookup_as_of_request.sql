-- Each get answered with the key's value after all effective commands with a smaller seq.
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
), gets AS (
    SELECT seq, k FROM cmd WHERE op_text = '2'
), answered AS (
    SELECT g.seq, g.k, e.seq AS e_seq, e.op_text AS e_op, e.v AS e_v
    FROM gets g ASOF LEFT JOIN eff e ON g.k = e.k AND g.seq > e.seq
)
SELECT a.seq, a.k AS config_key,
       CASE WHEN a.k = '' THEN NULL
            WHEN a.e_seq IS NOT NULL THEN CASE WHEN a.e_op = '1' THEN a.e_v END
            ELSE s.config_value END AS config_value,
       CASE WHEN a.k = '' THEN false
            WHEN a.e_seq IS NOT NULL THEN a.e_op = '1'
            ELSE s.config_key IS NOT NULL END AS found
FROM answered a LEFT JOIN config_entries s ON s.config_key = a.k
