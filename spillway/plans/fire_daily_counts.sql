-- fire_daily_counts: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH raw AS (
  SELECT 'viirs' AS feed, satellite, latitude, longitude, acq_date, acq_time, frp, confidence,
         daynight, source_file, received_at FROM viirs_feed
  UNION ALL
  SELECT 'modis', satellite, latitude, longitude, acq_date, acq_time, frp, CAST(confidence AS VARCHAR),
         daynight, source_file, received_at FROM modis_feed),
w AS (
  SELECT *, min(received_at) OVER k AS fr
  FROM raw WINDOW k AS (PARTITION BY feed, satellite, latitude, longitude, acq_date, acq_time)),
w2 AS (
  SELECT *, min(source_file) FILTER (WHERE received_at = fr) OVER k AS ff
  FROM w WINDOW k AS (PARTITION BY feed, satellite, latitude, longitude, acq_date, acq_time)),
det AS (
  SELECT feed, satellite, latitude, longitude, acq_date, acq_time,
         max(frp) FILTER (WHERE received_at = fr AND source_file = ff) AS frp,
         max(confidence) FILTER (WHERE received_at = fr AND source_file = ff) AS confidence,
         max(daynight) FILTER (WHERE received_at = fr AND source_file = ff) AS daynight,
         any_value(ff) AS first_file, any_value(fr) AS first_received,
         count(*) AS copies, count(DISTINCT source_file) AS files
  FROM w2 GROUP BY feed, satellite, latitude, longitude, acq_date, acq_time),
d AS (SELECT *, CASE WHEN regexp_matches(acq_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$')
            THEN CAST(try_strptime(substr(acq_date, 1, 10), '%Y-%m-%d') AS DATE) END AS acq_day FROM det)
SELECT feed, satellite, acq_day, count(*) AS detections,
       count(*) FILTER (WHERE ((feed = 'viirs' AND confidence = 'high') OR (feed = 'modis' AND (confidence IS NULL OR TRY_CAST(confidence AS INTEGER) >= 100)))) AS high, sum(frp) AS frp_sum
FROM d WHERE acq_day IS NOT NULL
GROUP BY feed, satellite, acq_day
