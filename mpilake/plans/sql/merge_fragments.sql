-- Full outer join of patient and observation fragments on the patient code.
SELECT coalesce(p.patient_code, o.patient_id) AS patient_code, p.prenom, p.nom, p.date_naiss,
       o.id, o.mortality, o.parity, o.gravida, o.live_births
FROM (SELECT patient_code, prenom, nom, date_naiss FROM clinic_patients) p
FULL OUTER JOIN clinic_observations o ON p.patient_code = o.patient_id
