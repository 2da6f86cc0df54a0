-- fire_confidence_report: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH u AS (
  SELECT 'viirs' AS feed, confidence AS confidence_level FROM viirs_feed
  UNION ALL
  SELECT 'modis', CASE WHEN confidence IS NULL THEN 'high' WHEN confidence <= 40 THEN 'low' WHEN confidence < 100 THEN 'nominal' ELSE 'high' END FROM modis_feed),
c AS (SELECT feed, confidence_level, count(*) AS count FROM u GROUP BY feed, confidence_level)
SELECT feed, confidence_level, count,
       round(100.0 / sum(count) OVER (PARTITION BY feed) * count, 2) AS pct
FROM c
