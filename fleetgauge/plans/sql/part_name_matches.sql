WITH names AS (
  SELECT trim(regexp_replace(lower(part_name), '\s+', ' ', 'g')) AS name, count(DISTINCT part_id) AS parts FROM part_issues GROUP BY 1 HAVING name <> ''
)
SELECT a.name, b.name, levenshtein(a.name, b.name) AS distance, a.parts, b.parts
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
WHERE distance <= 2 AND 4 * distance <= greatest(length(a.name), length(b.name))
