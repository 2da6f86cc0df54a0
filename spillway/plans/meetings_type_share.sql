-- meetings_type_share: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH c AS (SELECT authorType, count(*) AS count FROM meetings GROUP BY 1)
SELECT authorType, count, round(100.0 / sum(count) OVER () * count, 2) AS pct FROM c
