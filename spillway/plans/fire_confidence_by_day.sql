-- fire_confidence_by_day: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH u AS (
  SELECT 'viirs' AS feed, confidence AS confidence_level, CASE WHEN regexp_matches(acq_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$') AND acq_time IS NOT NULL
            THEN strftime(try_strptime(substr(acq_date, 1, 10), '%Y-%m-%d')
                          + to_minutes(CAST(floor(acq_time / 100.0) AS BIGINT) * 60 + ((acq_time % 100) + 100) % 100),
                          '%Y-%m-%d %H:%M:%S') END AS acq_datetime FROM viirs_feed
  UNION ALL
  SELECT 'modis', CASE WHEN confidence IS NULL THEN 'high' WHEN confidence <= 40 THEN 'low' WHEN confidence < 100 THEN 'nominal' ELSE 'high' END, CASE WHEN regexp_matches(acq_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$') AND acq_time IS NOT NULL
            THEN strftime(try_strptime(substr(acq_date, 1, 10), '%Y-%m-%d')
                          + to_minutes(CAST(floor(acq_time / 100.0) AS BIGINT) * 60 + ((acq_time % 100) + 100) % 100),
                          '%Y-%m-%d %H:%M:%S') END FROM modis_feed),
d AS (SELECT feed, CAST(substr(acq_datetime, 1, 10) AS DATE) AS acq_day, confidence_level FROM u WHERE acq_datetime IS NOT NULL),
c AS (SELECT feed, acq_day, confidence_level, count(*) AS count FROM d GROUP BY 1, 2, 3)
SELECT feed, acq_day, confidence_level, count,
       round(100.0 / sum(count) OVER (PARTITION BY feed, acq_day) * count, 2) AS pct
FROM c
