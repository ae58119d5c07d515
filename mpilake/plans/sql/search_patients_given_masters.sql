-- Page 2 (25 per page) of masters matching 'ra' that grant api_access, with the visible total and hidden count.
WITH cur AS (
  SELECT master_patient_id, purpose, coalesce(granted, false) AS granted FROM (
    SELECT *, row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) AS rn
    FROM consent_events WHERE purpose IN ('api_access', 'research', 'analytics')
  ) WHERE rn = 1
),
ok AS (SELECT master_patient_id FROM cur WHERE purpose = 'api_access' AND granted),
matches AS (
  SELECT * FROM golden_records
  WHERE contains(lower(concat_ws(' ', coalesce(full_name, ''), coalesce(cin, ''), master_patient_id)), 'ra')
),
vis AS (SELECT * FROM matches WHERE master_patient_id IN (SELECT master_patient_id FROM ok)),
ranked AS (SELECT row_number() OVER (ORDER BY lower(full_name), master_patient_id) AS position, * FROM vis)
SELECT position, master_patient_id, full_name, cin, birth_date, gender,
       (SELECT count(*) FROM vis) AS total, (SELECT count(*) FROM matches) - (SELECT count(*) FROM vis) AS hidden
FROM ranked WHERE position BETWEEN 26 AND 50
