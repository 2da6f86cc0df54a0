-- meetings_zip_quality: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH o AS (
  SELECT CASE WHEN authorZipCode IS NULL THEN 'missing'
              WHEN TRY_CAST(NULLIF(regexp_extract(authorZipCode, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL THEN 'unreadable'
              WHEN TRY_CAST(NULLIF(regexp_extract(authorZipCode, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) < 1000 OR TRY_CAST(NULLIF(regexp_extract(authorZipCode, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) >= 99999 THEN 'out_of_range'
              ELSE 'valid' END AS outcome
  FROM meetings),
c AS (SELECT outcome, count(*) AS rows FROM o GROUP BY 1)
SELECT outcome, rows, round(100.0 / sum(rows) OVER () * rows, 2) AS pct FROM c
