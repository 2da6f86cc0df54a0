-- meetings_overlaps: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH m AS (
  SELECT id, authorId, enabled, title, try_strptime(startAt, '%Y-%m-%d %H:%M:%S') AS s,
         try_strptime(endAt, '%Y-%m-%d %H:%M:%S') AS e, try_strptime(updatedAt, '%Y-%m-%d %H:%M:%S') AS updated
  FROM meetings),
latest AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, title DESC NULLS LAST,
            CASE WHEN enabled THEN 2 WHEN NOT enabled THEN 1 ELSE 0 END DESC,
            authorId DESC NULLS LAST, s DESC NULLS LAST, e DESC NULLS LAST) = 1),
planned AS (SELECT * FROM latest WHERE enabled IS DISTINCT FROM false AND e > s),
pairs AS (
  SELECT a.id, a.authorId, b.id AS other, b.s AS other_start,
         epoch(least(a.e, b.e) - greatest(a.s, b.s)) / 60 AS shared
  FROM planned a JOIN planned b ON a.authorId = b.authorId AND a.s < b.e AND b.s < a.e AND a.id <> b.id)
SELECT id, authorId, count(*) OVER (PARTITION BY id) AS clashes, other AS longest_id, shared AS shared_minutes
FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY shared DESC, other_start, other) = 1
