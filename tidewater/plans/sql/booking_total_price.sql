-- Service price plus items at price x quantity.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
p AS (
  SELECT id, CAST(coalesce(service.price, 0) AS DECIMAL(18,2)) AS service_price,
    CAST(coalesce((SELECT sum(coalesce(x.price * x.quantity, 0)) FROM unnest(products) t(x)), 0)
       + coalesce((SELECT sum(coalesce(x.price * x.quantity, 0)) FROM unnest(attributes) t(x)), 0) AS DECIMAL(18,2)) AS items_price
  FROM cur)
SELECT id, service_price, items_price, CAST(service_price + items_price AS DECIMAL(18,2)) AS total_price FROM p
