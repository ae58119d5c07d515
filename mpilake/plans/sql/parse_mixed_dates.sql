-- Dates in several written forms; the first form giving a real date wins, anything else is NULL.
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT naissance AS raw FROM pharmacy_patients UNION ALL SELECT date_naiss FROM clinic_patients UNION ALL SELECT dob FROM imaging_patients)
), s AS (
  SELECT raw, split_part(regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1) AS s FROM v
), p AS (
  SELECT raw, s, regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1) AS a, regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2) AS b,
         regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) AS y, regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') AS slash,
         regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') AS dash
  FROM s
)
SELECT raw, CAST(coalesce(
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(s, '\d{4}/\d{2}/\d{2}') THEN try_strptime(s, '%Y/%m/%d') END,
    CASE WHEN slash OR dash THEN try_strptime(y || '-' || lpad(b, 2, '0') || '-' || lpad(a, 2, '0'), '%Y-%m-%d') END,
    CASE WHEN slash THEN try_strptime(y || '-' || lpad(a, 2, '0') || '-' || lpad(b, 2, '0'), '%Y-%m-%d') END
  ) AS DATE) AS parsed
FROM p
