-- population_by_postal_prefix: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH clean AS (
  SELECT region_code, region_name,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN dept_code IN ('2A', '2B') THEN '20' ELSE dept_code END, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS dept_code,
         dept_name, districts, cantons, communes,
         TRY_CAST(NULLIF(regexp_extract(replace(pop_municipal, ',', ''), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pop_municipal,
         TRY_CAST(NULLIF(regexp_extract(replace(pop_total, ',', ''), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pop_total,
         dept_code AS raw_code
  FROM departments)
SELECT CASE WHEN dept_code < 100 THEN dept_code ELSE dept_code // 10 END AS prefix,
       count(*) AS departments, CAST(sum(pop_municipal) AS BIGINT) AS pop_municipal,
       CAST(sum(pop_total) AS BIGINT) AS pop_total
FROM clean WHERE dept_code IS NOT NULL GROUP BY 1
