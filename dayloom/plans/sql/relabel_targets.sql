-- Samples after the relabeling rules for etl-nodes, etl-services and etl-processes.
WITH p AS (SELECT *, m['instance'] AS addr, m['job'] AS job FROM ({{label_maps}})),
r AS (
  SELECT name, ts, value,
    CASE
      WHEN job = 'etl-nodes' AND regexp_full_match(addr, '(.*):\d+')
        THEN map_concat(m, MAP {'instance': regexp_extract(addr, '^(.*):\d+$', 1)})
      WHEN job = 'etl-services' AND addr IS NOT NULL
        THEN map_concat(m, MAP {'service': split_part(addr, ':', 1)})
      WHEN job = 'etl-processes' AND regexp_full_match(addr, '(.*):\d+')
        THEN map_concat(m, MAP {'job': regexp_extract(addr, '^(.*):\d+$', 1)})
      ELSE m END AS m2
  FROM p
)
SELECT name,
       '{' || array_to_string(list_transform(list_sort(map_entries(m2)),
                                             lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS labels,
       ts, value
FROM r
