-- Votes of every non-null birth-date value for four exact formats; the most voted wins (ties in list order).
WITH cols AS (
  SELECT 'pharmacy_patients' AS table_name, 'naissance' AS column_name, naissance AS v FROM pharmacy_patients
  UNION ALL SELECT 'clinic_patients', 'date_naiss', date_naiss FROM clinic_patients
  UNION ALL SELECT 'imaging_patients', 'dob', dob FROM imaging_patients
), votes AS (
  SELECT table_name, column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(trim(v), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(v), '%Y-%m-%d') IS NOT NULL) AS v0,
         count(*) FILTER (WHERE regexp_full_match(trim(v), '\d{2}/\d{2}/\d{4}') AND try_strptime(trim(v), '%d/%m/%Y') IS NOT NULL) AS v1,
         count(*) FILTER (WHERE regexp_full_match(trim(v), '\d{4}/\d{2}/\d{2}') AND try_strptime(trim(v), '%Y/%m/%d') IS NOT NULL) AS v2,
         count(*) FILTER (WHERE regexp_full_match(trim(v), '\d{2}/\d{2}/\d{4}') AND try_strptime(trim(v), '%m/%d/%Y') IS NOT NULL) AS v3
  FROM cols GROUP BY 1, 2
), ranked AS (
  SELECT table_name, column_name, n_values, fmt, votes,
         row_number() OVER (PARTITION BY table_name, column_name ORDER BY votes DESC, pos) AS rn
  FROM votes, (VALUES (0, 'yyyy-MM-dd'), (1, 'dd/MM/yyyy'), (2, 'yyyy/MM/dd'), (3, 'MM/dd/yyyy')) f(pos, fmt),
       LATERAL (SELECT CASE pos WHEN 0 THEN v0 WHEN 1 THEN v1 WHEN 2 THEN v2 ELSE v3 END AS votes)
)
SELECT table_name, column_name, CASE WHEN votes > 0 THEN fmt END AS chosen_format, votes, n_values FROM ranked WHERE rn = 1
