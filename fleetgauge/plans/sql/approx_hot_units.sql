WITH c AS (SELECT destination_container_id, count(*) AS transfers FROM fuel_transfers GROUP BY 1),
n AS (SELECT count(*) AS n FROM fuel_transfers)
SELECT destination_container_id, transfers, transfers / n AS share FROM c, n WHERE transfers / n >= 0.01
