-- Totals over the whole consent history as stored.
SELECT count(*) AS events,
       count(*) FILTER (WHERE granted) AS granted_events,
       count(DISTINCT master_patient_id) AS patients,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE granted) / count(*), 2) END AS grant_rate
FROM consent_events
