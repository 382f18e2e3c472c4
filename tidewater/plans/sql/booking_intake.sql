-- Intake map (last repeat wins) and the primary resource.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
e AS (SELECT c.id, x.field AS k, x.value AS v, x.i
      FROM cur c, unnest(list_transform(c.additional_fields, lambda f, i: {'field': f.field, 'value': f.value, 'i': i})) t(x)
      WHERE x.field IS NOT NULL),
l AS (SELECT id, k, v FROM e QUALIFY row_number() OVER (PARTITION BY id, k ORDER BY i DESC) = 1),
m AS (SELECT id, map_from_entries(list({'k': k, 'v': v})) AS intake FROM l GROUP BY id)
SELECT c.id, coalesce(m.intake, MAP {}) AS intake, c.resources[1].id AS primary_resource_id,
       c.resources[1].name AS primary_resource_name
FROM cur c LEFT JOIN m USING (id)
