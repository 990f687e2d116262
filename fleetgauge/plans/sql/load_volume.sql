WITH units AS (SELECT DISTINCT load_master_id, wh_id, unnest(handling_units).hu_id AS hu_id FROM wh_loads),
scans AS (
  SELECT u.load_master_id, l.item_number, l.tran_qty, i.length * i.width AS area, i.height, i.unit_weight
  FROM units u JOIN wh_tran_log l ON l.wh_id = u.wh_id AND l.hu_id = u.hu_id AND l.tran_type = '322'
  LEFT JOIN wh_items i ON i.item_number = l.item_number
)
SELECT w.load_master_id, w.load_id, w.wh_id, coalesce(sum(s.tran_qty), 0) AS pieces,
       coalesce(sum(s.tran_qty * CAST(s.area AS DOUBLE) * s.height), 0) AS volume,
       coalesce(sum(s.tran_qty * s.unit_weight), 0) AS weight,
       count(DISTINCT s.item_number) FILTER (s.area IS NULL OR s.height IS NULL OR s.unit_weight IS NULL) AS items_to_measure
FROM wh_loads w LEFT JOIN scans s USING (load_master_id) GROUP BY ALL
