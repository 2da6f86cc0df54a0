-- meetings_duration_stats: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH m AS (
  SELECT id, authorId, authorType, authorZipCode, title, enabled,
         try_strptime(startAt, '%Y-%m-%d %H:%M:%S') AS startAt, try_strptime(endAt, '%Y-%m-%d %H:%M:%S') AS endAt, try_strptime(updatedAt, '%Y-%m-%d %H:%M:%S') AS updatedAt,
         body, url, createdAt, fullAddress, lat, lng, link
  FROM meetings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, title DESC NULLS LAST,
             CASE WHEN enabled THEN 2 WHEN NOT enabled THEN 1 ELSE 0 END DESC,
             authorId DESC NULLS LAST, authorType DESC NULLS LAST, authorZipCode DESC NULLS LAST,
             body DESC NULLS LAST, createdAt DESC NULLS LAST, endAt DESC NULLS LAST, fullAddress DESC NULLS LAST,
             lat DESC NULLS LAST, link DESC NULLS LAST, lng DESC NULLS LAST, startAt DESC NULLS LAST,
             url DESC NULLS LAST) AS rn,
         count(DISTINCT updatedAt) OVER (PARTITION BY id)
           + max(CASE WHEN updatedAt IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY id) AS versions
  FROM m),
latest AS (SELECT * FROM ranked WHERE rn = 1),
d AS (
  SELECT coalesce(lower(trim(authorType)), 'unknown') AS author_type, epoch_us(endAt - startAt) / 60000000.0 AS minutes
  FROM latest WHERE startAt IS NOT NULL AND endAt IS NOT NULL)
SELECT author_type, count(*) AS meetings, count(*) FILTER (WHERE minutes < 0) AS negative,
       avg(minutes) FILTER (WHERE minutes >= 0) AS avg_minutes, max(minutes) FILTER (WHERE minutes >= 0) AS max_minutes
FROM d GROUP BY 1
