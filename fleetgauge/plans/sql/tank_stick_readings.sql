WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
supply AS (SELECT container_id, equipment_uid FROM fuel_containers WHERE NOT is_burn_tank),
sticks AS (
  SELECT s.container_id, l.entry_id, l.logged_at,
         CAST(regexp_extract(l.notes, '(?i)stick\s+([0-9]+(?:\.[0-9]+)?)\s*in', 1) AS DECIMAL(12,2)) AS stick_inches
  FROM unit_log l JOIN equipment e USING (equipment_id) JOIN supply s ON s.equipment_uid = e.equipment_uid
  WHERE l.entry_kind = 'TASK' AND upper(trim(l.task_name)) = 'TANK STICK'
    AND regexp_extract(l.notes, '(?i)stick\s+([0-9]+(?:\.[0-9]+)?)\s*in', 1) <> ''
),
legs AS (
  SELECT container_id, transfer_id, transfer_date, sum(signed) AS change FROM (
    SELECT transfer_id, transfer_date, source_container_id AS container_id, -quantity AS signed FROM t
    WHERE source_container_id IS NOT NULL
    UNION ALL SELECT transfer_id, transfer_date, destination_container_id, quantity FROM t)
  WHERE container_id IN (SELECT container_id FROM supply)
  GROUP BY 1, 2, 3
)
SELECT s.container_id, s.entry_id, s.logged_at, s.stick_inches,
  CAST(coalesce(sum(g.change), 0) AS DECIMAL(38,2)) AS book_balance, count(g.transfer_id) AS transfers_before
FROM sticks s LEFT JOIN legs g ON g.container_id = s.container_id AND g.transfer_date <= s.logged_at
GROUP BY s.container_id, s.entry_id, s.logged_at, s.stick_inches
