-- Per master: linked records, sources, business records per domain and first / last activity date.
WITH biz AS (
  SELECT d.master_patient_id, 'purchase' AS domain, CAST(coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN try_strptime(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}/\d{2}/\d{2}') THEN try_strptime(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y/%m/%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') OR regexp_full_match(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(p.purchase_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0'), '%Y-%m-%d') END) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM pharmacy_purchases) p JOIN decisions d ON d.source_system = 'pharmacy' AND d.source_patient_id = p.customer_id
  UNION ALL
  SELECT d.master_patient_id, 'consultation', CAST(coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN try_strptime(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}/\d{2}/\d{2}') THEN try_strptime(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y/%m/%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') OR regexp_full_match(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(v.admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0'), '%Y-%m-%d') END) AS DATE)
  FROM (SELECT DISTINCT * FROM clinic_visits) v JOIN decisions d ON d.source_system = 'consultation' AND d.source_patient_id = CAST(v.patient_id AS VARCHAR)
  UNION ALL
  SELECT d.master_patient_id, 'exam', CAST(coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN try_strptime(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}/\d{2}/\d{2}') THEN try_strptime(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y/%m/%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') OR regexp_full_match(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(e.exam_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0'), '%Y-%m-%d') END) AS DATE)
  FROM (SELECT DISTINCT * FROM imaging_exams) e JOIN decisions d ON d.source_system = 'imaging' AND d.source_patient_id = e.patient_code
), acts AS (
  SELECT master_patient_id, count(*) FILTER (WHERE domain = 'purchase') AS n_purchases,
         count(*) FILTER (WHERE domain = 'consultation') AS n_consultations, count(*) FILTER (WHERE domain = 'exam') AS n_exams,
         min(day) AS first_activity, max(day) AS last_activity
  FROM biz GROUP BY master_patient_id
), links AS (
  SELECT master_patient_id, count(*) AS n_records, count(DISTINCT source_system) AS n_sources FROM decisions GROUP BY master_patient_id
)
SELECT l.master_patient_id, l.n_records, l.n_sources, coalesce(a.n_purchases, 0) AS n_purchases,
       coalesce(a.n_consultations, 0) AS n_consultations, coalesce(a.n_exams, 0) AS n_exams, a.first_activity, a.last_activity
FROM links l LEFT JOIN acts a USING (master_patient_id)
