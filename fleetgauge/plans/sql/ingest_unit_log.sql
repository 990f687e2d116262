WITH g AS (SELECT * FROM unit_log WHERE entry_kind IN ('METER', 'HOURS', 'TASK')
    AND NOT (entry_kind = 'METER' AND (reading IS NULL OR reading < 0))
    AND NOT (entry_kind = 'HOURS' AND (hours IS NULL OR hours < 0 OR hours > 24))
    AND NOT (entry_kind = 'TASK' AND task_name IS NULL))
SELECT min(entry_id) AS entry_id, equipment_id, logged_at, entry_kind, reading, hours, task_name, notes, CAST(logged_at AS DATE) AS log_date
FROM g GROUP BY equipment_id, logged_at, entry_kind, reading, hours, task_name, notes
