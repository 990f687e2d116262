WITH f AS (SELECT * FROM equipment_fields WHERE NOT is_deleted)
SELECT e.equipment_id, o.string_value AS operator, t.string_value AS transmission, s.bool_value AS subcontractor,
       u.string_value AS unassigned_description
FROM equipment e
LEFT JOIN f o ON o.entity_id = e.equipment_id AND upper(rtrim(o.field_name)) = 'OPERATOR'
LEFT JOIN f t ON t.entity_id = e.equipment_id AND upper(rtrim(t.field_name)) = 'TRANSMISSION'
LEFT JOIN f s ON s.entity_id = e.equipment_id AND upper(rtrim(s.field_name)) = 'SUBCONTRACTOR'
LEFT JOIN f u ON u.entity_id = e.equipment_id AND upper(rtrim(u.field_name)) = 'UNASSIGNED DESCRIPTION'
