WITH i AS (SELECT item_number, CAST(length + 2 * width + 2 * height AS DECIMAL(15,2)) AS girth, unit_weight, freight_class_id FROM wh_items),
c AS (SELECT item_number, girth, coalesce(girth <= 129, false) AS girth_ok, coalesce(NOT (unit_weight >= 150), true) AS weight_ok,
        coalesce(freight_class_id = 1, false) AS class_ok FROM i)
SELECT *, girth_ok AND weight_ok AND class_ok AS eligible FROM c
