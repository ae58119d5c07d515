-- First word and remainder of the cleaned name (imaging names lose their dots first).
WITH v AS (
  SELECT DISTINCT 'pharmacy' AS source_system, nom_complet AS raw FROM pharmacy_patients
  UNION ALL SELECT DISTINCT 'imaging', patient_name FROM imaging_patients
), c AS (
  SELECT source_system, raw,
         trim(regexp_replace(CASE WHEN source_system = 'imaging' THEN replace(coalesce(raw, ''), '.', '') ELSE coalesce(raw, '') END,
                             '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS v
  FROM v
)
SELECT source_system, raw,
       CASE WHEN strpos(v, ' ') > 0 THEN split_part(v, ' ', 1) ELSE v END AS first_name,
       CASE WHEN strpos(v, ' ') > 0 THEN substr(v, strpos(v, ' ') + 1) ELSE '' END AS last_name
FROM c
