-- Digits only, kept when 6 to 12 of them.
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT cin AS raw FROM pharmacy_patients
    UNION ALL SELECT no_cin FROM clinic_patients
    UNION ALL SELECT cin_number FROM imaging_patients)
), d AS (SELECT raw, regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS digits FROM v)
SELECT raw, CASE WHEN length(digits) BETWEEN 6 AND 12 THEN digits ELSE '' END AS cleaned FROM d
