-- score_distribution: the expected result stated independently in DuckDB SQL over the raw tables (one view per table).
WITH b AS (
  SELECT *, (id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL AND score IS NOT NULL) AS complete
  FROM score_batches),
per_batch AS (
  SELECT id, batch_id, count(*) AS n FROM b WHERE complete GROUP BY id, batch_id),
first_ok AS (
  SELECT id, min(batch_id) FILTER (WHERE n = 1) AS first_ok FROM per_batch GROUP BY id),
audited AS (
  SELECT b.batch_id, b.fname, b.lname, b.id, b.score,
         CASE WHEN NOT b.complete THEN 'null_required'
              WHEN b.id IN (SELECT id FROM scores) THEN 'key_exists'
              WHEN f.first_ok IS NOT NULL AND b.batch_id > f.first_ok THEN 'key_exists'
              WHEN p.n > 1 THEN 'duplicate_in_batch'
              ELSE 'ok' END AS status
  FROM b LEFT JOIN per_batch p ON b.complete AND p.id = b.id AND p.batch_id = b.batch_id
         LEFT JOIN first_ok f ON b.complete AND f.id = b.id),
final AS (
  SELECT id, fname, lname, score FROM scores
  UNION ALL
  SELECT id, fname, lname, score FROM audited WHERE status = 'ok'),
buckets AS (SELECT CAST(floor(score / 100) * 100 AS INTEGER) AS bucket, count(*) AS people FROM final GROUP BY 1)
SELECT bucket, people, round(100.0 / sum(people) OVER () * people, 2) AS pct FROM buckets
