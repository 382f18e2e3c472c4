WITH cur AS (SELECT id, max_by({'p': products}, fetched_at) AS b FROM bookings GROUP BY id),
products AS (SELECT DISTINCT id FROM (SELECT unnest(b.p).id AS id FROM cur
             UNION ALL SELECT c.id FROM (SELECT unnest(contents) AS c FROM offerings) WHERE c.kind = 'product') WHERE id IS NOT NULL)
SELECT m.id, p.id, coalesce(len(product_restrictions), 0) > 0
FROM promotions m, products p
WHERE affect_products AND (coalesce(len(product_restrictions), 0) = 0 OR list_contains(product_restrictions, p.id))
