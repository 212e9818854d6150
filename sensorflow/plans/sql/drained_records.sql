-- Node records at or after the audit group's latest saved position (0 where none).
WITH starts AS (
  SELECT "partition", arg_max("offset", (committed_at, "offset")) AS s
  FROM consumer_positions WHERE group_id = 'drain-audit' AND topic = 'plant.nodes' GROUP BY ALL
)
SELECT r."partition", r."offset", decode(r."key") AS "key", decode(r."value") AS "value"
FROM node_records r LEFT JOIN starts s ON r."partition" = s."partition"
WHERE r.topic = 'plant.nodes' AND r."offset" >= coalesce(s.s, 0)
