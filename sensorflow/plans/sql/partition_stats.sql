-- Record count, offsets, record times, null keys and tombstones per topic partition.
WITH recs AS (
  SELECT * FROM reading_records UNION ALL SELECT * FROM envelope_records UNION ALL SELECT * FROM node_records
)
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys, count(*) FILTER (WHERE "value" IS NULL) AS tombstones
FROM recs GROUP BY topic, "partition"
