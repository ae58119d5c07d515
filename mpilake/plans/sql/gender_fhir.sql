-- Lake sex codes: male / female, other values trimmed and lower-cased.
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT sexe AS raw FROM pharmacy_patients
    UNION ALL SELECT genre FROM clinic_patients
    UNION ALL SELECT sex FROM imaging_patients)
)
SELECT raw,
       CASE WHEN lower(trim(raw)) IN ('m', 'h', 'homme', 'male') THEN 'male'
            WHEN lower(trim(raw)) IN ('f', 'femme', 'female') THEN 'female'
            ELSE lower(trim(raw)) END AS gender
FROM v
