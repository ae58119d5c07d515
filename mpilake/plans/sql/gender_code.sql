-- Matching sex codes: M, F or ''.
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT sexe AS raw FROM pharmacy_patients UNION ALL SELECT genre FROM clinic_patients UNION ALL SELECT sex FROM imaging_patients)
), g AS (SELECT raw, upper(trim(regexp_replace(coalesce(raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS g FROM v)
SELECT raw, CASE WHEN g IN ('M', 'H', 'HOMME', 'MALE', 'MASCULIN') THEN 'M'
                 WHEN g IN ('F', 'FEMME', 'FEMALE', 'FEMININ') THEN 'F' ELSE '' END AS gender
FROM g
