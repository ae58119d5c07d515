-- Per purpose: masters granting, refusing, never answering, and unknown ids holding a state.
WITH cur AS (
  SELECT master_patient_id, purpose, coalesce(granted, false) AS granted FROM (
    SELECT *, row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) AS rn
    FROM consent_events WHERE purpose IN ('api_access', 'research', 'analytics')
  ) WHERE rn = 1
),
m AS (SELECT DISTINCT master_patient_id FROM golden_records),
p AS (SELECT * FROM (VALUES ('api_access'), ('research'), ('analytics')) t(purpose)),
c AS (
  SELECT p.purpose,
         (SELECT count(*) FROM cur JOIN m USING (master_patient_id) WHERE cur.purpose = p.purpose AND cur.granted) AS granted,
         (SELECT count(*) FROM cur JOIN m USING (master_patient_id) WHERE cur.purpose = p.purpose AND NOT cur.granted) AS refused,
         (SELECT count(DISTINCT master_patient_id) FROM cur WHERE cur.purpose = p.purpose
            AND master_patient_id NOT IN (SELECT master_patient_id FROM m)) AS unknown_masters
  FROM p
)
SELECT purpose, granted, refused, (SELECT count(*) FROM m) - granted - refused AS no_event, unknown_masters FROM c
