WITH cur AS (SELECT id, max_by({'i': invoice_id, 's': service, 'p': products, 'a': attributes}, fetched_at) AS b FROM bookings GROUP BY id),
items AS (SELECT id, sum(x.price * x.quantity) AS total
          FROM (SELECT id, unnest(list_concat(coalesce(b.p, []), coalesce(b.a, []))) AS x FROM cur) GROUP BY id),
booked AS (SELECT b.i AS id, count(*) AS n, sum(coalesce(b.s.price, 0) + coalesce(total, 0)) AS total
           FROM cur LEFT JOIN items USING (id) WHERE b.i IS NOT NULL GROUP BY b.i)
SELECT coalesce(v.id, k.id), coalesce(n, 0), coalesce(total, 0), amount, amount - coalesce(total, 0),
       CASE WHEN v.id IS NULL THEN 'no invoice' WHEN k.id IS NULL THEN 'no booking' WHEN amount IS NULL THEN 'no amount'
            WHEN amount = coalesce(total, 0) THEN 'match' ELSE 'mismatch' END
FROM invoices v FULL JOIN booked k ON v.id = k.id
