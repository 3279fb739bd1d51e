SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS paid_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE payment_status = 'refunded'), 0) AS DECIMAL(20,2)) AS refunded_amount
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY 1
