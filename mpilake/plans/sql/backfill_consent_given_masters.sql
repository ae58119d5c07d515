-- Demo grants missing from the history: api_access always, research below bucket 7, analytics below bucket 4.
WITH m AS (
  SELECT DISTINCT master_patient_id, CAST(CAST('0x' || substr(sha1(master_patient_id), 1, 8) AS BIGINT) % 10 AS INTEGER) AS bucket
  FROM golden_records
), wanted AS (
  SELECT master_patient_id, purpose, bucket
  FROM m, (VALUES ('api_access', 10), ('research', 7), ('analytics', 4)) t(purpose, cutoff)
  WHERE bucket < cutoff
)
SELECT w.master_patient_id, w.purpose, true AS granted, w.bucket FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM consent_events e WHERE e.master_patient_id = w.master_patient_id AND e.purpose = w.purpose)
