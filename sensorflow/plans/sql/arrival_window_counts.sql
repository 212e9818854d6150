-- Records and tombstones per topic and 10-second window of record time.
WITH recs AS (
  SELECT * FROM reading_records UNION ALL SELECT * FROM envelope_records UNION ALL SELECT * FROM node_records
)
SELECT topic, to_timestamp(floor(epoch_ms("timestamp") / 10000) * 10) AS window_start,
       count(*) AS records, count(*) FILTER (WHERE "value" IS NULL) AS tombstones
FROM recs GROUP BY ALL
