SELECT wh_id, shipment_status, CAST(date_trunc('month', shipment_status_date) AS DATE) AS month, count(*) AS loads,
  CAST(sum(coalesce(len(handling_units), 0)) AS BIGINT) AS handling_units,
  count(*) FILTER (WHERE coalesce(len(handling_units), 0) = 0) AS empty_loads,
  count(*) FILTER (WHERE upper(load_id) LIKE '%DOOR%') AS door_loads
FROM wh_loads GROUP BY 1, 2, 3
