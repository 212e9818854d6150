-- Rows fetched twice, and messages sent twice, per topic partition.
WITH recs AS (
  SELECT * FROM reading_records UNION ALL SELECT * FROM envelope_records UNION ALL SELECT * FROM node_records
), offs AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value("key") AS k, any_value("value") AS v
  FROM recs GROUP BY ALL
), resent AS (
  SELECT topic, "partition", sum(n - 1) AS resent
  FROM (SELECT topic, "partition", k, v, count(*) AS n FROM offs WHERE k IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT o.topic, o."partition", CAST(sum(copies) - count(*) AS BIGINT) AS refetched,
       CAST(coalesce(any_value(r.resent), 0) AS BIGINT) AS resent
FROM offs o LEFT JOIN resent r ON o.topic = r.topic AND o."partition" = r."partition"
GROUP BY o.topic, o."partition"
