-- Metric samples with their labels as a map.
SELECT name, labels, ts, value,
       map_from_entries(list_transform(
         list_filter(string_split(trim(labels, '{}'), ','), lambda x: x <> ''),
         lambda x: {'key': split_part(x, '=', 1), 'value': trim(split_part(x, '=', 2), '"')})) AS m
FROM metric_samples
