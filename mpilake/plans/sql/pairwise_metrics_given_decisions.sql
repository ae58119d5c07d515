-- Pair counts of a resolution (the view decisions) against ground truth, from group sizes.
WITH t AS (SELECT DISTINCT source, source_patient_id, ground_truth_id FROM linkage_truth),
j AS (SELECT d.master_patient_id, t.ground_truth_id FROM decisions d JOIN t ON d.source_system = t.source AND d.source_patient_id = t.source_patient_id),
cells AS (SELECT master_patient_id, ground_truth_id, count(*) AS n FROM j GROUP BY 1, 2),
s AS (
  SELECT (SELECT count(*) FROM j) AS n_records,
         (SELECT count(DISTINCT master_patient_id) FROM j) AS n_predicted,
         (SELECT count(DISTINCT ground_truth_id) FROM j) AS n_true,
         (SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM cells) AS tp,
         (SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM (SELECT count(*) AS n FROM j GROUP BY master_patient_id)) AS pp,
         (SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM (SELECT count(*) AS n FROM j GROUP BY ground_truth_id)) AS tt
), m AS (
  SELECT n_records, n_predicted, n_true, CAST(tp AS BIGINT) AS tp, CAST(pp - tp AS BIGINT) AS fp, CAST(tt - tp AS BIGINT) AS fn FROM s
), r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM m
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
