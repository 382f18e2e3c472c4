-- Promotions that apply to catalog services and packages.
SELECT p.id AS promotion_id, o.id AS offering_id, o.kind,
       len(CASE o.kind WHEN 'service' THEN p.service_restrictions ELSE p.package_restrictions END) > 0 AS restricted
FROM promotions p JOIN offerings o
  ON (o.kind = 'service' AND coalesce(p.affect_services, false)
      AND (len(p.service_restrictions) = 0 OR list_contains(p.service_restrictions, o.id)))
  OR (o.kind = 'package' AND coalesce(p.affect_packages, false)
      AND (len(p.package_restrictions) = 0 OR list_contains(p.package_restrictions, o.id)))
