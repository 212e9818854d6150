-- Each alert rule: usable or not, with typed values or the first failing field.
WITH checked AS (
  SELECT rule_id, trim(tem) AS t, trim(lowest_cnt) AS l, "interval" AS i,
         coalesce(regexp_full_match(trim(tem), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS tem_ok,
         coalesce(regexp_full_match(trim(lowest_cnt), '[0-9]+'), false) AS low_ok,
         coalesce(regexp_full_match("interval", '''([0-9]+)'' (SECOND|MINUTE|HOUR)')
                  AND CAST(regexp_extract("interval", '''([0-9]+)''', 1) AS BIGINT) > 0, false) AS int_ok
  FROM alert_rules
)
SELECT rule_id, tem_ok AND low_ok AND int_ok AS valid,
       CASE WHEN NOT tem_ok THEN 'tem' WHEN NOT low_ok THEN 'lowest_cnt' WHEN NOT int_ok THEN 'interval' END AS reason,
       CASE WHEN tem_ok AND low_ok AND int_ok THEN CAST(t AS DECIMAL(10,3)) END AS tem_value,
       CASE WHEN tem_ok AND low_ok AND int_ok THEN CAST(l AS BIGINT) END AS lowest_cnt_value,
       CASE WHEN tem_ok AND low_ok AND int_ok THEN
         CAST(regexp_extract(i, '''([0-9]+)''', 1) AS BIGINT)
         * CASE regexp_extract(i, ' (SECOND|MINUTE|HOUR)$', 1) WHEN 'SECOND' THEN 1 WHEN 'MINUTE' THEN 60 ELSE 3600 END
       END AS window_seconds,
       CASE WHEN tem_ok AND low_ok AND int_ok THEN replace(replace(i, ' ', '-'), '''', '') END AS t_range
FROM checked
