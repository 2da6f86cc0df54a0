-- meetings_department_share: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH c AS (
  SELECT (CASE WHEN TRY_CAST(NULLIF(regexp_extract(authorZipCode, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) >= 1000 AND TRY_CAST(NULLIF(regexp_extract(authorZipCode, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) < 99999 THEN TRY_CAST(NULLIF(regexp_extract(authorZipCode, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) END) // 1000 AS authorDept, count(*) AS count FROM meetings GROUP BY 1)
SELECT authorDept, count, round(100.0 / sum(count) OVER () * count, 2) AS pct FROM c
