-- Samples with environment and team labels added where absent.
WITH p AS (
  SELECT name, ts, value,
         map_concat(MAP {'environment': 'production', 'team': 'data_engineering'}, m) AS m2
  FROM ({{label_maps}})
)
SELECT name,
       '{' || array_to_string(list_transform(list_sort(map_entries(m2)),
                                             lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS labels,
       ts, value
FROM p
