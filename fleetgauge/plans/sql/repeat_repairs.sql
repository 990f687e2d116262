WITH c AS (
  SELECT DISTINCT w.work_order_id, w.entity_id, w.opened_at, l.item_code_id
  FROM work_orders w, unnest(w.lines) AS u(l)
  WHERE w.entity_type = 0 AND l.is_deleted = false AND l.item_code_id IS NOT NULL
)
SELECT DISTINCT a.entity_id, a.item_code_id, a.work_order_id AS first_order_id, b.work_order_id AS second_order_id,
  CAST((epoch_us(b.opened_at) - epoch_us(a.opened_at)) // 3600000000 AS BIGINT) AS hours_between
FROM c a JOIN c b ON a.entity_id = b.entity_id AND a.item_code_id = b.item_code_id AND a.work_order_id <> b.work_order_id
WHERE (b.opened_at > a.opened_at OR (b.opened_at = a.opened_at AND b.work_order_id > a.work_order_id))
  AND b.opened_at <= a.opened_at + INTERVAL 720 HOUR
