-- Source-qualified ids and their SHA-256 uuids for the clinic patient and child tables.
WITH ids AS (
  SELECT 'clinic_patients' AS table_name, patient_code AS row_id, patient_code AS pid FROM clinic_patients
  UNION ALL SELECT 'clinic_visits', id, patient_id FROM clinic_visits
  UNION ALL SELECT 'clinic_diagnoses', id, patient_id FROM clinic_diagnoses
  UNION ALL SELECT 'clinic_observations', id, patient_id FROM clinic_observations
), s AS (
  SELECT DISTINCT table_name, row_id, CASE WHEN pid IS NOT NULL THEN 'consultation_' || CAST(pid AS VARCHAR) END AS source_patient_id FROM ids
)
SELECT table_name, row_id, source_patient_id,
       CASE WHEN source_patient_id IS NOT NULL THEN sha256('consultation|' || source_patient_id) END AS patient_uuid
FROM s
