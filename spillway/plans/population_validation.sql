-- population_validation: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH clean AS (
  SELECT region_code, region_name,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN dept_code IN ('2A', '2B') THEN '20' ELSE dept_code END, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS dept_code,
         dept_name, districts, cantons, communes,
         TRY_CAST(NULLIF(regexp_extract(replace(pop_municipal, ',', ''), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pop_municipal,
         TRY_CAST(NULLIF(regexp_extract(replace(pop_total, ',', ''), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pop_total,
         dept_code AS raw_code
  FROM departments),
i AS (
  SELECT raw_code AS dept_code,
         CASE WHEN dept_code IS NULL THEN 'bad_code'
              WHEN pop_municipal IS NULL OR pop_total IS NULL THEN 'bad_population'
              WHEN pop_municipal > pop_total THEN 'municipal_above_total'
              WHEN districts IS NULL OR cantons IS NULL OR communes IS NULL THEN 'missing_counts'
              WHEN count(*) OVER (PARTITION BY dept_code) > 1 THEN 'shared_code' END AS issue
  FROM clean)
SELECT DISTINCT dept_code, issue FROM i WHERE issue IS NOT NULL
