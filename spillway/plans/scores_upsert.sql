-- scores_upsert: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH v AS (
  SELECT * FROM score_batches
  WHERE id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL AND score IS NOT NULL),
agree AS (
  SELECT id, batch_id, any_value(fname) AS fname, any_value(lname) AS lname, any_value(score) AS score
  FROM v GROUP BY id, batch_id HAVING count(DISTINCT (fname, lname, score)) = 1),
last AS (
  SELECT id, arg_max(fname, batch_id) AS fname, arg_max(lname, batch_id) AS lname,
         arg_max(score, batch_id) AS score
  FROM agree GROUP BY id)
SELECT s.id, s.fname, s.lname, s.score FROM scores s WHERE s.id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, fname, lname, score FROM last
