-- Age at 2025-12-31 and its reporting band, for each clinic patient code and parsed birth date.
WITH s AS (
  SELECT patient_code, split_part(regexp_replace(date_naiss, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1) AS s FROM clinic_patients
), p AS (
  SELECT patient_code, s, regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1) AS a, regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2) AS b,
         regexp_extract(s, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) AS y, regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') AS slash,
         regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') AS dash
  FROM s
), d AS (
  SELECT DISTINCT patient_code, CAST(coalesce(
      CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(s, '\d{4}/\d{2}/\d{2}') THEN try_strptime(s, '%Y/%m/%d') END,
      CASE WHEN slash OR dash THEN try_strptime(y || '-' || lpad(b, 2, '0') || '-' || lpad(a, 2, '0'), '%Y-%m-%d') END,
      CASE WHEN slash THEN try_strptime(y || '-' || lpad(a, 2, '0') || '-' || lpad(b, 2, '0'), '%Y-%m-%d') END
    ) AS DATE) AS birth_date
  FROM p
), a AS (SELECT patient_code, birth_date, date_diff('day', birth_date, DATE '2025-12-31') / 365.25 AS age FROM d)
SELECT patient_code, birth_date, age,
       CASE WHEN age BETWEEN 0 AND 0.0767 THEN '0-28 j' WHEN age BETWEEN 0.0795 AND 0.1616 THEN '29-59 j'
            WHEN age BETWEEN 0.1667 AND 0.9167 THEN '2-11 m' WHEN age BETWEEN 1 AND 4 THEN '1-4 ans'
            WHEN age BETWEEN 5 AND 14 THEN '5-14 ans' WHEN age BETWEEN 15 AND 24 THEN '15-24 ans'
            WHEN age BETWEEN 25 AND 59 THEN '25-59 ans' WHEN age BETWEEN 60 AND 120 THEN '60 ans et plus'
            ELSE 'unknown' END AS age_tranche
FROM a
