-- fire_grid_hotspots: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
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
cells AS (
  SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_row, CAST(floor(longitude * 10) AS INTEGER) AS cell_col,
         count(*) AS detections, count(DISTINCT acq_date) AS days, sum(frp) AS frp_sum, max(frp) AS max_frp
  FROM det GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY detections DESC, cell_row ASC, cell_col ASC) AS INTEGER) AS position
  FROM cells)
SELECT * FROM ranked WHERE position <= 100
