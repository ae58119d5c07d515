-- Latest counted event per (master, purpose); NULL granted reads false.
SELECT master_patient_id, purpose, coalesce(granted, false) AS granted, recorded_at, consent_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) AS rn
  FROM consent_events
  WHERE purpose IN ('api_access', 'research', 'analytics')
) WHERE rn = 1
