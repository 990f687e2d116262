WITH held AS (
  SELECT entity_id, work_order_id, opened_at AS a,
    least(CASE status_id WHEN 2 THEN status_date WHEN 1 THEN TIMESTAMP '2026-01-01' END, CASE WHEN status_id IN (1, 2) AND (status_id = 1 OR status_date IS NOT NULL) THEN TIMESTAMP '2026-01-01' END) AS b
  FROM work_orders WHERE entity_type = 0
), months AS (
  SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS month
), parts AS (
  SELECT entity_id, work_order_id, month, greatest(a, month) AS a, least(b, month + INTERVAL 1 MONTH) AS b
  FROM held JOIN months ON a < month + INTERVAL 1 MONTH AND b > month WHERE a < b
), islands AS (
  SELECT *, greatest(a, coalesce(max(b) OVER (PARTITION BY entity_id, month ORDER BY a, b, work_order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS free_from
  FROM parts
)
SELECT entity_id, month::date, sum(greatest(0, epoch(b) - epoch(free_from))) / 3600.0 AS down_hours,
  sum(greatest(0, epoch(b) - epoch(free_from))) / (epoch(month + INTERVAL 1 MONTH) - epoch(month)), count(DISTINCT work_order_id)
FROM islands GROUP BY entity_id, month
