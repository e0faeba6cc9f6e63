-- Commands that cannot take effect, with the first applicable reason.
WITH raw AS (
    SELECT DISTINCT seq, op_code, config_key, config_value, issued_at FROM config_commands
), cmd AS (
    SELECT seq, issued_at, config_value,
           regexp_replace(op_code, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op_text,
           regexp_replace(config_key, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k,
           regexp_replace(config_value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v
    FROM raw
)
SELECT seq, problem FROM (
    SELECT seq,
           CASE WHEN op_text IS NULL OR op_text NOT IN ('1', '2', '3', '4') THEN 'bad_op'
                WHEN COALESCE(k, '') = '' THEN 'blank_key'
                WHEN op_text = '1' AND config_value IS NULL THEN 'missing_value' END AS problem
    FROM cmd)
WHERE problem IS NOT NULL
