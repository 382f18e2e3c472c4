-- Services under their named categories.
WITH cats AS (SELECT DISTINCT category_id, category_name FROM offerings
              WHERE category_name IS NOT NULL AND category_id IS NOT NULL)
SELECT o.id AS service_id, o.name AS service_name, o.category_id, c.category_name
FROM offerings o JOIN cats c ON c.category_id = o.category_id WHERE o.kind = 'service'
