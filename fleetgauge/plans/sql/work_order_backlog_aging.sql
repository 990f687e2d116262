WITH o AS (
  SELECT *, (epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(opened_at)) // 86400000000 AS age,
    len(list_filter(coalesce(lines, []), lambda l: l.is_deleted = false)) AS active_lines
  FROM work_orders WHERE status_id = 1 AND opened_at <= TIMESTAMP '2025-12-31 00:00:00'
)
SELECT entity_type, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE 'over 90' END AS bucket,
  count(*) AS orders, min(opened_at) AS oldest_opened_at, CAST(sum(active_lines) AS BIGINT) AS lines
FROM o GROUP BY 1, 2
