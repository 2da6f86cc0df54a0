-- fire_confidence_cube: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH u AS (
  SELECT 'viirs' AS feed, satellite, confidence AS confidence_level FROM viirs_feed
  UNION ALL
  SELECT 'modis', satellite, CASE WHEN confidence IS NULL THEN 'high' WHEN confidence <= 40 THEN 'low' WHEN confidence < 100 THEN 'nominal' ELSE 'high' END FROM modis_feed)
SELECT feed, satellite, confidence_level,
       CAST(grouping(feed) + grouping(satellite) + grouping(confidence_level) AS INTEGER) AS level,
       count(*) AS rows
FROM u GROUP BY ROLLUP (feed, satellite, confidence_level)
