WITH ops AS (
  SELECT e.equipment_id,
         CASE WHEN rtrim(o.string_value) = '' THEN u.string_value ELSE o.string_value END AS operator
  FROM equipment e
  LEFT JOIN equipment_fields o ON o.entity_id = e.equipment_id AND NOT o.is_deleted
       AND upper(rtrim(o.field_name)) = 'OPERATOR'
  LEFT JOIN equipment_fields u ON u.entity_id = e.equipment_id AND NOT u.is_deleted
       AND upper(rtrim(u.field_name)) = 'UNASSIGNED DESCRIPTION'
) SELECT equipment_id, operator FROM ops
