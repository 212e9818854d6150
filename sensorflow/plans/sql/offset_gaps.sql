-- Runs of absent offsets inside each topic partition.
WITH recs AS (
  SELECT topic, "partition", "offset" FROM reading_records UNION
  SELECT topic, "partition", "offset" FROM envelope_records UNION
  SELECT topic, "partition", "offset" FROM node_records
), prev AS (
  SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p
  FROM recs
)
SELECT topic, "partition", p + 1 AS first_missing, "offset" - 1 AS last_missing FROM prev WHERE "offset" - p > 1
