-- modis_normalize: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
SELECT latitude, longitude, brightness, scan, track, satellite, version, bright_t31, frp, daynight,
       source_file, received_at, CASE WHEN confidence IS NULL THEN 'high' WHEN confidence <= 40 THEN 'low' WHEN confidence < 100 THEN 'nominal' ELSE 'high' END AS confidence_level,
       CASE WHEN regexp_matches(acq_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$') AND acq_time IS NOT NULL
            THEN strftime(try_strptime(substr(acq_date, 1, 10), '%Y-%m-%d')
                          + to_minutes(CAST(floor(acq_time / 100.0) AS BIGINT) * 60 + ((acq_time % 100) + 100) % 100),
                          '%Y-%m-%d %H:%M:%S') END AS acq_datetime,
       CAST(NULL AS DOUBLE) AS bright_ti4, CAST(NULL AS DOUBLE) AS bright_ti5
FROM modis_feed
