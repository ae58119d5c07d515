-- Masters whose current research consent is granted.
WITH cur AS (
  SELECT master_patient_id, purpose, coalesce(granted, false) AS granted FROM (
    SELECT *, row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) AS rn
    FROM consent_events WHERE purpose IN ('api_access', 'research', 'analytics')
  ) WHERE rn = 1
)
SELECT * FROM golden_records
WHERE master_patient_id IN (SELECT master_patient_id FROM cur WHERE purpose = 'research' AND granted)
