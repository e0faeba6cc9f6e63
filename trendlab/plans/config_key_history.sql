-- Per key: counts of sets, gets and deletes, first and last seq, and the last op.
WITH raw AS (
    SELECT DISTINCT seq, op_code, config_key, config_value, issued_at FROM config_commands
), cmd AS (
    SELECT seq, issued_at, config_value,
           regexp_replace(op_code, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op_text,
           regexp_replace(config_key, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k,
           regexp_replace(config_value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v
    FROM raw
)
SELECT k AS config_key,
       COUNT(*) FILTER (WHERE op_text = '1')::BIGINT AS sets,
       COUNT(*) FILTER (WHERE op_text = '2')::BIGINT AS gets,
       COUNT(*) FILTER (WHERE op_text = '3')::BIGINT AS deletes,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq,
       CASE arg_max(op_text, seq) WHEN '1' THEN 'set' WHEN '2' THEN 'get' ELSE 'delete' END AS last_op
FROM cmd WHERE op_text IN ('1', '2', '3') AND k <> ''
GROUP BY k
