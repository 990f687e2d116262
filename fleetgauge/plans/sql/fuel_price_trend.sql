WITH t AS (
  SELECT * FROM fuel_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1
),
l AS (SELECT upper(rtrim(fluid_code)) AS fluid, CAST(date_trunc('month', transfer_date) AS DATE) AS month, unnest(layers) AS l
      FROM t WHERE transfer_type = 2),
g AS (SELECT fluid, month, CAST(sum(l.quantity) AS DECIMAL(38,2)) AS gallons, CAST(sum(l.unit_cost * l.quantity) AS DECIMAL(38,6)) AS cost FROM l GROUP BY 1, 2)
SELECT *, CASE WHEN gallons <> 0 THEN CAST(cost AS DOUBLE) / CAST(gallons AS DOUBLE) END AS cost_per_gallon FROM g
