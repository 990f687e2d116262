WITH wh AS (SELECT wh_id FROM wh_loads GROUP BY wh_id ORDER BY count(*) DESC, wh_id LIMIT 1),
w AS (SELECT upper(rtrim(wh_id)) AS w FROM wh),
ld AS (SELECT control_number_2 FROM wh_tran_log WHERE tran_type = '341' AND upper(rtrim(wh_id)) = (SELECT w FROM w)
       AND control_number_2 IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, control_number_2 LIMIT 1),
hus AS (SELECT DISTINCT unnest(handling_units).hu_id AS hu_id FROM wh_loads WHERE upper(rtrim(wh_id)) = (SELECT w FROM w)),
items AS (SELECT DISTINCT item_number FROM wh_tran_log WHERE tran_type = '341' AND control_number_2 = (SELECT control_number_2 FROM ld)
          AND upper(rtrim(wh_id)) = (SELECT w FROM w) AND hu_id IN (SELECT hu_id FROM hus)),
i AS (SELECT wh_items.*, length + 2 * width + 2 * height AS girth FROM wh_items, w
      WHERE item_number IN (SELECT item_number FROM items)
        AND list_contains(list_transform(stocked_in, lambda s: upper(rtrim(s))), w.w))
SELECT item_number, length, width, height, coalesce(CAST(CAST(girth AS DECIMAL(38,2)) AS VARCHAR), '') || '"' AS girth_text,
  CASE WHEN girth <= 129 THEN 'Under 129", can ship SP' ELSE 'Over 129", cannot ship SP' END AS girth_verdict,
  unit_weight, CASE WHEN unit_weight >= 150 THEN 'Over 150lbs cannot ship SP' ELSE 'Under 150lbs can ship SP' END AS weight_verdict,
  CASE WHEN freight_class_id = 1 THEN 'Product setup as SP' ELSE 'Product not setup SP' END AS freight_class_verdict
FROM i
