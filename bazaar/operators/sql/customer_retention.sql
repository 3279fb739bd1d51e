WITH cohorts AS (
  SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id)
SELECT cohort_month, datediff('month', cohort_month, o.created_at::DATE) AS months_after,
       count(DISTINCT user_id) AS customers,
       (SELECT count(*) FROM cohorts s WHERE s.cohort_month = c.cohort_month) AS cohort_size
FROM cohorts c JOIN shop_orders o USING (user_id) WHERE o.created_at IS NOT NULL
GROUP BY ALL
