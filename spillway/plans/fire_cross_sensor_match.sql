-- fire_cross_sensor_match: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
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
t AS (SELECT *, epoch(CAST(CASE WHEN regexp_matches(acq_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$') AND acq_time IS NOT NULL
            THEN strftime(try_strptime(substr(acq_date, 1, 10), '%Y-%m-%d')
                          + to_minutes(CAST(floor(acq_time / 100.0) AS BIGINT) * 60 + ((acq_time % 100) + 100) % 100),
                          '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)) AS t FROM det),
v AS (SELECT * FROM t WHERE feed = 'viirs' AND t IS NOT NULL),
m AS (SELECT * FROM t WHERE feed = 'modis' AND t IS NOT NULL),
p AS (
  SELECT v.satellite, v.latitude, v.longitude, v.acq_date, v.acq_time,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(m.latitude - v.latitude) / 2), 2)
             + cos(radians(v.latitude)) * cos(radians(m.latitude))
               * pow(sin(radians(m.longitude - v.longitude) / 2), 2)))) AS d
  FROM v JOIN m ON abs(v.t - m.t) <= 1800)
SELECT satellite, latitude, longitude, acq_date, acq_time, count(*) AS matches, min(d) AS nearest_km
FROM p WHERE d <= 1.0
GROUP BY satellite, latitude, longitude, acq_date, acq_time
