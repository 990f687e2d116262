WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
cards AS (
  SELECT DISTINCT e.equipment_uid, upper(trim(f.string_value)) AS card_number
  FROM equipment_fields f JOIN equipment e ON e.equipment_id = f.entity_id
  WHERE upper(trim(f.field_name)) = 'FUEL CARD' AND NOT f.is_deleted AND trim(f.string_value) <> ''
),
f AS (
  SELECT t.*, c.equipment_uid FROM t JOIN fuel_containers c ON c.container_id = t.destination_container_id
  WHERE c.is_burn_tank AND t.transfer_type IN (0, 1) AND t.employee_id IS NOT NULL
)
SELECT f.transfer_id, cards.card_number, f.equipment_uid, f.employee_id, f.transfer_date, f.quantity
FROM f JOIN cards USING (equipment_uid)
WHERE NOT EXISTS (
  SELECT 1 FROM cards own JOIN fuel_card_drivers d ON upper(trim(d.card_number)) = own.card_number
  WHERE own.equipment_uid = f.equipment_uid AND d.employee_id = f.employee_id
    AND CAST(f.transfer_date AS DATE) BETWEEN d.valid_from AND coalesce(d.valid_to, DATE '9999-12-31'))
