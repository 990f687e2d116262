SELECT e.equipment_id, concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', substr(e.description, 1, 80)) AS short, substr(concat_ws('', e.model_year || ' ', e.make || ' ', e.model || ' ', e.description || ' '), 1, 120) AS long, concat_ws('', e.description || ' ', e.make || ' ', e.model || ' ', e.model_year || ' ') AS description_first FROM equipment e
