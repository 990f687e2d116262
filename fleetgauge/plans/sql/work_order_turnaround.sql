WITH o AS (SELECT *, (epoch_us(status_date) - epoch_us(opened_at)) / 86400000000.0 AS days FROM work_orders
           WHERE status_id = 2 AND status_date IS NOT NULL AND status_date >= opened_at)
SELECT entity_type, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS orders, avg(days) AS avg_days,
  max(days) AS max_days, count(*) FILTER (WHERE days <= 7) AS within_7
FROM o GROUP BY 1, 2
