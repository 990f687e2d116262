-- Sets grow by one code at a time, as long as enough orders hold them.
WITH RECURSIVE orders AS (
  SELECT row_number() OVER () AS o, list_sort(list_distinct(list_transform(list_filter(lines, lambda l: NOT l.is_deleted AND l.item_code_id IS NOT NULL), lambda l: l.item_code_id))) AS codes
  FROM work_orders
), filled AS (SELECT * FROM orders WHERE len(codes) > 0
), n AS (SELECT count(*) AS n FROM filled
), single AS (SELECT code, count(*) AS orders FROM (SELECT unnest(codes) AS code FROM filled) GROUP BY 1 HAVING count(*) * 100 >= (SELECT n FROM n)
), sets AS (
  SELECT [code] AS codes, orders FROM single
  UNION ALL
  SELECT grown.codes, grown.orders FROM (
    SELECT list_append(s.codes, c.code) AS codes, (SELECT count(*) FROM filled f WHERE list_has_all(f.codes, list_append(s.codes, c.code))) AS orders
    FROM sets s JOIN single c ON c.code > s.codes[-1]) grown
  WHERE grown.orders * 100 >= (SELECT n FROM n)
)
SELECT codes, s.orders, s.orders / n::double, s.orders / n::double / product(x.orders / n::double)
FROM sets s, n, single x WHERE len(codes) > 1 AND list_contains(codes, x.code) GROUP BY codes, s.orders, n
