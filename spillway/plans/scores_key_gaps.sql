-- Ranges of unused ids after appending every acceptable row batch by batch.
WITH complete AS (
    SELECT batch_id, id, count(*) AS n FROM score_batches
    WHERE id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL AND score IS NOT NULL
    GROUP BY batch_id, id),
held AS (
    SELECT id FROM scores
    UNION
    SELECT id FROM complete WHERE n = 1),
ordered AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM held)
SELECT id + 1 AS first_id, next_id - 1 AS last_id, next_id - id - 1 AS ids
FROM ordered WHERE next_id > id + 1
