-- fire_delivery_overlap: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH raw AS (
  SELECT 'viirs' AS feed, satellite, latitude, longitude, acq_date, acq_time, frp, confidence,
         daynight, source_file, received_at FROM viirs_feed
  UNION ALL
  SELECT 'modis', satellite, latitude, longitude, acq_date, acq_time, frp, CAST(confidence AS VARCHAR),
         daynight, source_file, received_at FROM modis_feed),
allrows AS (
  SELECT 'viirs' AS feed, source_file, received_at, CAST(v AS VARCHAR) AS h FROM viirs_feed v
  UNION ALL
  SELECT 'modis', source_file, received_at, CAST(m AS VARCHAR) FROM modis_feed m),
firsts AS (
  SELECT feed, satellite, latitude, longitude, acq_date, acq_time,
         arg_min(source_file, (received_at, source_file)) AS first_file
  FROM raw GROUP BY ALL),
per_file_det AS (
  SELECT DISTINCT r.feed, r.source_file, r.satellite, r.latitude, r.longitude, r.acq_date, r.acq_time
  FROM raw r),
marked AS (
  SELECT p.feed, p.source_file, (p.source_file = f.first_file) AS is_new
  FROM per_file_det p JOIN firsts f
    ON p.feed = f.feed AND p.satellite IS NOT DISTINCT FROM f.satellite
   AND p.latitude IS NOT DISTINCT FROM f.latitude AND p.longitude IS NOT DISTINCT FROM f.longitude
   AND p.acq_date IS NOT DISTINCT FROM f.acq_date AND p.acq_time IS NOT DISTINCT FROM f.acq_time),
dets AS (
  SELECT feed, source_file, count(*) AS detections, count(*) FILTER (WHERE is_new) AS new,
         count(*) FILTER (WHERE NOT is_new) AS seen_before
  FROM marked GROUP BY 1, 2),
files AS (
  SELECT feed, source_file, min(received_at) AS received_at, count(*) AS rows,
         count(*) - count(DISTINCT h) AS exact_repeats
  FROM allrows GROUP BY 1, 2)
SELECT f.feed, f.source_file, f.received_at, f.rows, d.detections, d.new, d.seen_before, f.exact_repeats
FROM files f JOIN dets d ON f.feed = d.feed AND f.source_file = d.source_file
