-- Lake patient rows with their master, method, score and duplicate flag.
WITH raw AS (
  SELECT 'pharmacy' AS source_system, trim(client_id) AS source_patient_id, nom_complet AS name_raw, NULL AS first_raw, NULL AS last_raw,
         naissance AS birth_raw, cin AS cin_raw, ville_naissance AS city_raw, adresse AS address_raw, sexe AS sex_raw,
         telephone AS phone_raw, 'pharmacy_patients' AS source_file
  FROM pharmacy_patients
  UNION ALL
  SELECT 'consultation', trim(CAST(patient_code AS VARCHAR)), concat_ws(' ', prenom, nom), prenom, nom, date_naiss, no_cin, ville_nai,
         NULL, genre, phone_number, 'clinic_patients'
  FROM clinic_patients
  UNION ALL
  SELECT 'imaging', trim(id_personne), replace(patient_name, '.', ''), NULL, NULL, dob, cin_number, birth_place, NULL, sex, tel,
         'imaging_patients'
  FROM imaging_patients
), cleaned AS (
  SELECT *,
         trim(regexp_replace(coalesce(name_raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS full_name,
         split_part(regexp_replace(birth_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1) AS s,
         regexp_replace(coalesce(cin_raw, ''), '[^0-9]', '', 'g') AS cin_digits,
         regexp_replace(coalesce(phone_raw, ''), '[^0-9]', '', 'g') AS phone_digits,
         upper(trim(regexp_replace(coalesce(sex_raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS g
  FROM raw
), parts AS (
  SELECT *, regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1) AS a, regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2) AS b,
         regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) AS y, regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') AS slash,
         regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') AS dash
  FROM cleaned
), proj AS (
  SELECT source_system, source_patient_id,
         CASE WHEN source_system = 'consultation' THEN trim(regexp_replace(coalesce(first_raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))
              WHEN strpos(full_name, ' ') > 0 THEN split_part(full_name, ' ', 1) ELSE full_name END AS first_name,
         CASE WHEN source_system = 'consultation' THEN trim(regexp_replace(coalesce(last_raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))
              WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, strpos(full_name, ' ') + 1) ELSE '' END AS last_name,
         full_name,
         CAST(coalesce(
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(s, '\d{4}/\d{2}/\d{2}') THEN try_strptime(s, '%Y/%m/%d') END,
           CASE WHEN slash OR dash THEN try_strptime(y || '-' || lpad(b, 2, '0') || '-' || lpad(a, 2, '0'), '%Y-%m-%d') END,
           CASE WHEN slash THEN try_strptime(y || '-' || lpad(a, 2, '0') || '-' || lpad(b, 2, '0'), '%Y-%m-%d') END
         ) AS DATE) AS birth_date,
         CASE WHEN length(cin_digits) BETWEEN 6 AND 12 THEN cin_digits ELSE '' END AS cin,
         trim(regexp_replace(coalesce(city_raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS birth_city,
         trim(regexp_replace(coalesce(address_raw, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS address,
         CASE WHEN g IN ('M', 'H', 'HOMME', 'MALE', 'MASCULIN') THEN 'M' WHEN g IN ('F', 'FEMME', 'FEMALE', 'FEMININ') THEN 'F' ELSE '' END AS gender,
         CASE WHEN starts_with(phone_digits, '261') AND length(phone_digits) >= 11 THEN '0' || right(phone_digits, 9) ELSE phone_digits END AS phone,
         source_file
  FROM parts
)
, rows AS (SELECT DISTINCT * FROM proj)
SELECT r.source_system, r.source_patient_id, r.full_name, r.birth_date, d.master_patient_id, d.method AS match_method,
       d.score AS match_score, d.method <> 'new_master' AS is_duplicate
FROM rows r LEFT JOIN decisions d ON r.source_system = d.source_system AND r.source_patient_id = d.source_patient_id
