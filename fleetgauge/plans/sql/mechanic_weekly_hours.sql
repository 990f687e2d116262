WITH g AS (
  SELECT mechanic_id, CAST(date_trunc('week', work_date) AS DATE) AS week, count(*) AS lines,
    CAST(sum(coalesce(regular_hours, 0)) AS DECIMAL(38,2)) AS regular,
    CAST(sum(coalesce(overtime_hours, 0)) AS DECIMAL(38,2)) AS overtime,
    CAST(sum(coalesce(double_time_hours, 0)) AS DECIMAL(38,2)) AS double_time
  FROM labor_entries WHERE NOT voided AND mechanic_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(regular + overtime + double_time AS DECIMAL(38,2)) AS total,
  CASE WHEN regular + overtime + double_time <> 0 THEN CAST(overtime + double_time AS DOUBLE) / CAST(regular + overtime + double_time AS DOUBLE) END AS overtime_share
FROM g
