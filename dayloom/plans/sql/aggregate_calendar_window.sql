-- Daily metrics with rolling sum and mean over the 7 calendar days ending at each row's day.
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
SELECT d.metric_date, d.customer_segment, d.tier_name, d.customer_count, d.total_value,
       d.avg_discount,
       (SELECT sum(o.total_value) FROM daily o
         WHERE o.customer_segment IS NOT DISTINCT FROM d.customer_segment
           AND o.tier_name IS NOT DISTINCT FROM d.tier_name
           AND ((d.metric_date IS NULL AND o.metric_date IS NULL)
                OR CAST(o.metric_date AS DATE) BETWEEN CAST(d.metric_date AS DATE) - 6
                                                   AND CAST(d.metric_date AS DATE))) AS rolling_7d_value,
       (SELECT avg(o.avg_discount) FROM daily o
         WHERE o.customer_segment IS NOT DISTINCT FROM d.customer_segment
           AND o.tier_name IS NOT DISTINCT FROM d.tier_name
           AND ((d.metric_date IS NULL AND o.metric_date IS NULL)
                OR CAST(o.metric_date AS DATE) BETWEEN CAST(d.metric_date AS DATE) - 6
                                                   AND CAST(d.metric_date AS DATE))) AS rolling_7d_avg_discount
FROM daily d
