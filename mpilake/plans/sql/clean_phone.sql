-- Digits only; 261 + at least 8 more digits becomes 0 + the last 9.
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT telephone AS raw FROM pharmacy_patients
    UNION ALL SELECT phone_number FROM clinic_patients
    UNION ALL SELECT tel FROM imaging_patients)
), d AS (SELECT raw, regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS digits FROM v)
SELECT raw, CASE WHEN starts_with(digits, '261') AND length(digits) >= 11 THEN '0' || right(digits, 9) ELSE digits END AS cleaned
FROM d
