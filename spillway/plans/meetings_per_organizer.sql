-- meetings_per_organizer: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH c AS (SELECT authorType, count(*) AS count FROM meetings GROUP BY 1)
SELECT authorType, count,
       CAST(row_number() OVER (ORDER BY authorType ASC NULLS LAST) AS INTEGER) AS position
FROM c
