-- Birth date text fetched into visits through the patient code.
SELECT v.id, v.patient_id, v.admission_date, v.discharge_date, v.create_date, v.visit_type, p.date_naiss
FROM clinic_visits v
LEFT JOIN (SELECT DISTINCT patient_code, date_naiss FROM clinic_patients) p ON v.patient_id = p.patient_code
