-- Response status of each request (reads the resolved masters as the view golden_records).
WITH cur AS (
  SELECT master_patient_id, purpose, coalesce(granted, false) AS granted FROM (
    SELECT *, row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) AS rn
    FROM consent_events WHERE purpose IN ('api_access', 'research', 'analytics')
  ) WHERE rn = 1
),
req AS (SELECT DISTINCT request_id, api_key, endpoint, method, master_patient_id, purpose FROM access_requests),
users AS (SELECT * FROM api_users WHERE active),
granted AS (SELECT master_patient_id, purpose FROM cur WHERE granted),
known AS (SELECT DISTINCT master_patient_id FROM golden_records),
j AS (
  SELECT r.*, u.user_id, u.username, u.role, g.master_patient_id IS NOT NULL AS has_consent, k.master_patient_id IS NOT NULL AS is_known,
         CASE WHEN r.endpoint = '/audit' OR (r.method = 'POST' AND r.endpoint = '/consents') THEN u.role = 'admin'
              ELSE u.role IN ('admin', 'analyst') END AS role_ok,
         r.purpose IS NOT NULL AND r.purpose IN ('api_access', 'research', 'analytics') AS purpose_ok
  FROM req r
  LEFT JOIN users u ON sha256(r.api_key) = u.api_key_hash
  LEFT JOIN granted g ON r.endpoint = '/patients/{id}' AND g.master_patient_id = r.master_patient_id AND g.purpose = r.purpose
  LEFT JOIN known k ON r.endpoint = '/patients/{id}' AND k.master_patient_id = r.master_patient_id
)
SELECT request_id, user_id, username, endpoint, method, purpose,
       CAST(CASE WHEN user_id IS NULL THEN 401
                 WHEN NOT role_ok THEN 403
                 WHEN endpoint IN ('/patients', '/patients/{id}') AND NOT purpose_ok THEN 422
                 WHEN endpoint = '/patients/{id}' AND NOT has_consent THEN 403
                 WHEN endpoint = '/patients/{id}' AND NOT is_known THEN 404
                 ELSE 200 END AS INTEGER) AS response_status,
       CASE WHEN user_id IS NOT NULL AND role_ok AND purpose_ok AND endpoint = '/patients/{id}' AND NOT has_consent
            THEN 'consentement non accorde pour la finalite ' || purpose END AS refusal_reason
FROM j
