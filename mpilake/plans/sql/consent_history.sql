-- Newest 200 events of PAT-0001, once per consent id.
SELECT CAST(row_number() OVER (ORDER BY recorded_at DESC, consent_id DESC) AS INTEGER) AS rank,
       consent_id, master_patient_id, purpose, granted, recorded_at
FROM (SELECT DISTINCT * FROM consent_events WHERE master_patient_id = 'PAT-0001')
ORDER BY rank
LIMIT 200
