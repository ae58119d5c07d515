-- Records, duplicates, created masters and duplicate rate per source.
SELECT source_system, count(*) AS records, count(*) FILTER (WHERE method <> 'new_master') AS duplicates,
       count(*) FILTER (WHERE method = 'new_master') AS masters_created,
       round(100.0 * count(*) FILTER (WHERE method <> 'new_master') / count(*), 2) AS duplicate_rate
FROM decisions GROUP BY source_system
