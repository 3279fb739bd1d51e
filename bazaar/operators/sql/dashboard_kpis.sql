WITH o AS (SELECT DISTINCT * FROM shop_orders),
     d AS (SELECT DATE '2025-05-31' AS as_of)
SELECT
  (SELECT count(*) FROM o)::BIGINT AS total_orders,
  (SELECT count(*) FROM o, d WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = as_of)::BIGINT AS orders_today,
  (SELECT count(*) FROM o, d WHERE date_trunc('month', created_at AT TIME ZONE 'UTC') = date_trunc('month', as_of))::BIGINT AS orders_this_month,
  (SELECT count(*) FROM o WHERE status = 'delivered')::BIGINT AS fulfilled_orders,
  (SELECT count(*) FROM o WHERE status = 'pending')::BIGINT AS pending_orders,
  (SELECT count(*) FROM o WHERE status = 'out_for_delivery')::BIGINT AS in_delivery,
  (SELECT coalesce(sum(total_amount), 0) FROM o WHERE payment_status = 'paid')::DECIMAL(20,2) AS total_revenue,
  (SELECT coalesce(sum(total_amount), 0) FROM o, d WHERE payment_status = 'paid'
     AND date_trunc('month', created_at AT TIME ZONE 'UTC') = date_trunc('month', as_of))::DECIMAL(20,2) AS revenue_this_month,
  (SELECT count(*) FROM products)::BIGINT AS total_products,
  (SELECT count(*) FROM products WHERE stock = 0)::BIGINT AS out_of_stock
