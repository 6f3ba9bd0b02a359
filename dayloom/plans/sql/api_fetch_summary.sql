-- Pages, distinct URLs, records and refetches per UTC day and status code.
WITH p AS (
  SELECT *,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
         THEN json_array_length(body, '$.data') ELSE 0 END AS n_records,
    fetched_at > min(fetched_at) OVER (PARTITION BY request_url) AS refetch
  FROM api_responses
)
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, status_code, count(*) AS pages,
       count(DISTINCT request_url) AS distinct_urls, CAST(sum(n_records) AS BIGINT) AS records,
       count(*) FILTER (WHERE refetch) AS refetched_pages
FROM p GROUP BY 1, 2
