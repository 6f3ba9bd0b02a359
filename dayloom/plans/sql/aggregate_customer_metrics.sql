-- Daily metrics per creation day, segment and tier, with 7-row rolling sum and mean.
WITH e AS ({{enrich_customers}}),
daily AS (
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS metric_date,
         customer_segment, tier_name,
         CAST(count(*) AS BIGINT) AS customer_count,
         sum(discounted_value) AS total_value,
         avg(discount) AS avg_discount
  FROM e
  GROUP BY ALL
)
SELECT *,
  sum(total_value) OVER w AS rolling_7d_value,
  avg(avg_discount) OVER w AS rolling_7d_avg_discount
FROM daily
WINDOW w AS (PARTITION BY customer_segment, tier_name ORDER BY metric_date ASC NULLS FIRST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
