-- Every cut of every series, each measured by the squared differences themselves.
WITH reconciled AS (
WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
sticks AS (
  SELECT c.container_id, CAST(l.logged_at AS DATE) AS date, l.logged_at AS measured_at,
         CAST(regexp_extract(lower(trim(l.notes)), '^stick ([0-9]+) in$', 1) AS INT) AS depth_inches
  FROM unit_log l JOIN equipment e USING (equipment_id) JOIN fuel_containers c USING (equipment_uid)
  WHERE l.entry_kind = 'TASK' AND upper(trim(l.task_name)) = 'TANK STICK' AND NOT c.is_burn_tank AND NOT c.is_deleted
    AND regexp_matches(lower(trim(l.notes)), '^stick [0-9]+ in$')
  QUALIFY row_number() OVER (PARTITION BY c.container_id, date ORDER BY l.logged_at DESC, l.entry_id DESC) = 1
),
legs AS (
  SELECT destination_container_id AS container_id, transfer_date, quantity FROM t
  UNION ALL SELECT source_container_id, transfer_date, -quantity FROM t
),
books AS (
  SELECT s.container_id, s.date, sum(l.quantity) AS book FROM sticks s
  JOIN legs l ON l.container_id = s.container_id AND l.transfer_date <= s.measured_at GROUP BY ALL
),
r AS (
  SELECT s.*, g.gallons AS measured, coalesce(b.book, 0) AS book, g.gallons - coalesce(b.book, 0) AS variance
  FROM sticks s LEFT JOIN books b USING (container_id, date)
  LEFT JOIN (SELECT DISTINCT * FROM tank_charts) g USING (container_id, depth_inches)
)
SELECT container_id, date, measured_at, depth_inches, measured, book, variance,
       variance - lag(variance) OVER (PARTITION BY container_id ORDER BY date) AS daily_variance
FROM r
), dated AS (
  SELECT *, date - lag(date) OVER (PARTITION BY container_id ORDER BY date) AS days FROM reconciled
), rates AS (
  SELECT container_id, date, daily_variance::double / days AS rate FROM dated WHERE daily_variance IS NOT NULL
), cuts AS (
  SELECT c.container_id, c.date, avg(r.rate) FILTER (r.date < c.date) AS earlier, avg(r.rate) FILTER (r.date >= c.date) AS later, avg(r.rate) AS mean
  FROM rates c JOIN rates r USING (container_id) GROUP BY ALL
  HAVING count(*) FILTER (r.date < c.date) >= 3 AND count(*) FILTER (r.date >= c.date) >= 3
), measured AS (
  SELECT c.container_id, c.date, earlier, later, sum((r.rate - CASE WHEN r.date < c.date THEN earlier ELSE later END) ** 2) AS left_over,
    sum((r.rate - mean) ** 2) AS total
  FROM cuts c JOIN rates r USING (container_id) WHERE earlier - later > 1e-9 GROUP BY ALL
)
SELECT container_id, date, earlier, later, 1 - left_over / total FROM measured
QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY round(left_over, 6), date) = 1
