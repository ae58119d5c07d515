-- NULL to '', Unicode white space trimmed and collapsed to one space.
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT nom_complet AS raw FROM pharmacy_patients UNION ALL SELECT adresse FROM pharmacy_patients
    UNION ALL SELECT ville_naissance FROM pharmacy_patients UNION ALL SELECT prenom FROM clinic_patients
    UNION ALL SELECT nom FROM clinic_patients UNION ALL SELECT ville_nai FROM clinic_patients
    UNION ALL SELECT patient_name FROM imaging_patients UNION ALL SELECT birth_place FROM imaging_patients)
)
SELECT raw, trim(regexp_replace(coalesce(raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS cleaned FROM v
