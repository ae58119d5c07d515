-- Each master granting research: links (by source, id), consents (newest first) and business record counts.
WITH cur AS (
  SELECT master_patient_id, purpose, coalesce(granted, false) AS granted FROM (
    SELECT *, row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) AS rn
    FROM consent_events WHERE purpose IN ('api_access', 'research', 'analytics')
  ) WHERE rn = 1
), vis AS (
  SELECT master_patient_id, full_name, birth_date FROM golden_records
  WHERE master_patient_id IN (SELECT master_patient_id FROM cur WHERE purpose = 'research' AND granted)
), links AS (
  SELECT master_patient_id,
         list(struct_pack(source_system := source_system, source_patient_id := source_patient_id, match_method := method,
                          match_score := round(score, 3)) ORDER BY source_system, source_patient_id) AS links
  FROM decisions GROUP BY master_patient_id
), cons AS (
  SELECT master_patient_id,
         list(struct_pack(consent_id := consent_id, purpose := purpose, granted := granted, recorded_at := recorded_at)
              ORDER BY recorded_at DESC, consent_id DESC) AS consents
  FROM (SELECT DISTINCT * FROM consent_events) GROUP BY master_patient_id
), biz AS (
  SELECT d.master_patient_id, 'purchase' AS domain FROM (SELECT DISTINCT * FROM pharmacy_purchases) p
    JOIN decisions d ON d.source_system = 'pharmacy' AND d.source_patient_id = p.customer_id
  UNION ALL SELECT d.master_patient_id, 'consultation' FROM (SELECT DISTINCT * FROM clinic_visits) v
    JOIN decisions d ON d.source_system = 'consultation' AND d.source_patient_id = CAST(v.patient_id AS VARCHAR)
  UNION ALL SELECT d.master_patient_id, 'exam' FROM (SELECT DISTINCT * FROM imaging_exams) e
    JOIN decisions d ON d.source_system = 'imaging' AND d.source_patient_id = e.patient_code
), counts AS (
  SELECT master_patient_id, count(*) FILTER (WHERE domain = 'purchase') AS n_purchases,
         count(*) FILTER (WHERE domain = 'consultation') AS n_consultations, count(*) FILTER (WHERE domain = 'exam') AS n_exams
  FROM biz GROUP BY master_patient_id
)
SELECT v.master_patient_id, v.full_name, v.birth_date, coalesce(l.links, []) AS links, coalesce(c.consents, []) AS consents,
       coalesce(n.n_purchases, 0) AS n_purchases, coalesce(n.n_consultations, 0) AS n_consultations, coalesce(n.n_exams, 0) AS n_exams
FROM vis v LEFT JOIN links l USING (master_patient_id) LEFT JOIN cons c USING (master_patient_id) LEFT JOIN counts n USING (master_patient_id)
