WITH latest AS (
  SELECT * FROM fuel_transfers QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
), marked AS (
  SELECT *, CASE WHEN transfer_date <= lag(transfer_date) OVER (PARTITION BY employee_id ORDER BY transfer_date, transfer_id) + INTERVAL 2 HOURS THEN 0 ELSE 1 END AS starts
  FROM latest WHERE employee_id IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY employee_id ORDER BY transfer_date, transfer_id ROWS UNBOUNDED PRECEDING) AS round FROM marked
)
SELECT employee_id, min(transfer_date), max(transfer_date), count(*), sum(quantity), count(DISTINCT destination_container_id)
FROM numbered GROUP BY employee_id, round
