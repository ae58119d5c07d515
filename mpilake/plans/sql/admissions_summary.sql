-- 2024 admissions with infant and maternal mortality percentages over all rows.
WITH pat_rows AS (
  SELECT patient_code,
         trim(regexp_replace(concat_ws(' ', prenom, nom), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name,
         CAST(coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN try_strptime(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}/\d{2}/\d{2}') THEN try_strptime(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y/%m/%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}[/-]\d{1,2}[/-]\d{4}') AND (regexp_full_match(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') OR regexp_full_match(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}')) THEN try_strptime(regexp_extract(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0'), '%Y-%m-%d') END) AS DATE) AS birth_date,
         CASE WHEN lower(trim(genre)) IN ('m', 'h', 'homme', 'male') THEN 'male'
              WHEN lower(trim(genre)) IN ('f', 'femme', 'female') THEN 'female' ELSE lower(trim(genre)) END AS gender
  FROM clinic_patients WHERE patient_code IS NOT NULL
), pat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_code ORDER BY name, birth_date NULLS LAST, gender NULLS LAST) AS rn FROM pat_rows
  ) WHERE rn = 1
), enc AS (
  SELECT patient_id, CAST(id AS VARCHAR) AS encounter_id, CAST(coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN try_strptime(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}/\d{2}/\d{2}') THEN try_strptime(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y/%m/%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}[/-]\d{1,2}[/-]\d{4}') AND (regexp_full_match(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') OR regexp_full_match(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}')) THEN try_strptime(regexp_extract(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(admission_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0'), '%Y-%m-%d') END) AS DATE) AS admission_date,
         CAST(coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN try_strptime(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{4}/\d{2}/\d{2}') THEN try_strptime(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '%Y/%m/%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}[/-]\d{1,2}[/-]\d{4}') AND (regexp_full_match(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') OR regexp_full_match(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}')) THEN try_strptime(regexp_extract(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_extract(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' || lpad(regexp_extract(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(split_part(regexp_replace(discharge_date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0'), '%Y-%m-%d') END) AS DATE) AS discharge_date, visit_type
  FROM clinic_visits
), cond AS (
  SELECT patient_id, diagnosis_code, category, diagnosis FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, diagnosis_code ORDER BY id) AS rn FROM clinic_diagnoses WHERE patient_id IS NOT NULL
  ) WHERE rn = 1
), obs AS (
  SELECT patient_id, mortality, parity, gravida, live_births FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY id) AS rn FROM clinic_observations WHERE patient_id IS NOT NULL
  ) WHERE rn = 1
), gold AS (
  SELECT CASE WHEN e.patient_id IS NOT NULL THEN sha256('consultation|consultation_' || CAST(e.patient_id AS VARCHAR)) END AS patient_uuid,
         CASE WHEN p.patient_code IS NOT NULL THEN 'consultation_' || CAST(p.patient_code AS VARCHAR) END AS source_patient_id,
         p.name, p.gender, p.birth_date,
         date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 AS age,
         CASE WHEN p.patient_code IS NULL THEN NULL
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 0 AND 0.0767 THEN '0-28 j'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 0.0795 AND 0.1616 THEN '29-59 j'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 0.1667 AND 0.9167 THEN '2-11 m'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 1 AND 4 THEN '1-4 ans'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 5 AND 14 THEN '5-14 ans'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 15 AND 24 THEN '15-24 ans'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 25 AND 59 THEN '25-59 ans'
              WHEN date_diff('day', p.birth_date, DATE '2025-12-31') / 365.25 BETWEEN 60 AND 120 THEN '60 ans et plus'
              ELSE 'unknown' END AS age_tranche,
         e.encounter_id, e.admission_date, e.discharge_date, e.visit_type, c.diagnosis_code, c.category, c.diagnosis,
         o.mortality, o.parity, o.gravida, o.live_births
  FROM enc e
  LEFT JOIN pat p ON e.patient_id = p.patient_code
  LEFT JOIN cond c ON e.patient_id = c.patient_id
  LEFT JOIN obs o ON e.patient_id = o.patient_id
), period AS (
  SELECT * FROM gold WHERE admission_date IS NOT NULL AND admission_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT count(*) AS admissions,
       CASE WHEN count(*) = 0 THEN NULL ELSE round(100.0 * count(*) FILTER (WHERE mortality = 1 AND birth_date IS NOT NULL
            AND date_diff('day', birth_date, admission_date) <= 365) / count(*), 2) END AS infant_mortality_pct,
       CASE WHEN count(*) = 0 THEN NULL ELSE round(100.0 * count(*) FILTER (WHERE mortality = 1 AND gender = 'female'
            AND starts_with(diagnosis_code, 'O')) / count(*), 2) END AS maternal_mortality_pct
FROM period
