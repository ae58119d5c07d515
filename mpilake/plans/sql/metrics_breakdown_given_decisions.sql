-- Pair counts restricted to pairs touching each method or source slice, from group sizes.
WITH t AS (SELECT DISTINCT source, source_patient_id, ground_truth_id FROM linkage_truth),
j AS (
  SELECT d.master_patient_id AS m, t.ground_truth_id AS g, d.method, d.source_system
  FROM decisions d JOIN t ON d.source_system = t.source AND d.source_patient_id = t.source_patient_id
),
slices AS (SELECT * FROM (VALUES ('method', 'exact'), ('method', 'probabilistic'), ('method', 'new_master'),
                                 ('source', 'pharmacy'), ('source', 'consultation'), ('source', 'imaging')) v(slice_kind, slice_value)),
marked AS (
  SELECT s.slice_kind, s.slice_value, j.m, j.g,
         CASE WHEN (s.slice_kind = 'method' AND j.method = s.slice_value) OR (s.slice_kind = 'source' AND j.source_system = s.slice_value)
              THEN 1 ELSE 0 END AS inside
  FROM slices s, j
),
cells AS (SELECT slice_kind, slice_value, count(*) AS n, sum(inside) AS r FROM marked GROUP BY slice_kind, slice_value, m, g),
preds AS (SELECT slice_kind, slice_value, count(*) AS n, sum(inside) AS r FROM marked GROUP BY slice_kind, slice_value, m),
trues AS (SELECT slice_kind, slice_value, count(*) AS n, sum(inside) AS r FROM marked GROUP BY slice_kind, slice_value, g),
c AS (
  SELECT s.slice_kind, s.slice_value,
         CAST(coalesce((SELECT sum(n * (n - 1) / 2 - (n - r) * (n - r - 1) / 2) FROM cells x WHERE x.slice_kind = s.slice_kind AND x.slice_value = s.slice_value), 0) AS BIGINT) AS tp,
         CAST(coalesce((SELECT sum(n * (n - 1) / 2 - (n - r) * (n - r - 1) / 2) FROM preds x WHERE x.slice_kind = s.slice_kind AND x.slice_value = s.slice_value), 0) AS BIGINT) AS pp,
         CAST(coalesce((SELECT sum(n * (n - 1) / 2 - (n - r) * (n - r - 1) / 2) FROM trues x WHERE x.slice_kind = s.slice_kind AND x.slice_value = s.slice_value), 0) AS BIGINT) AS tt
  FROM slices s
), m AS (SELECT slice_kind, slice_value, tp, pp - tp AS fp, tt - tp AS fn FROM c),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM m
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
