-- Package availability, remaining quantity, limit and duration in minutes.
SELECT id,
       coalesce(can_be_purchased, false) AND coalesce(is_active, false) AND coalesce(is_visible, false)
         AND (coalesce(sales_limit = 0, false) OR coalesce(sold < sales_limit, false)) AS is_available,
       coalesce(sales_limit = 0, false) AS is_unlimited,
       CASE WHEN NOT coalesce(sales_limit = 0, false) THEN greatest(coalesce(sales_limit - sold, 0), 0) END AS remaining,
       coalesce(coalesce(is_use_package_limit, false) AND package_limit > 0 AND sold >= package_limit, false) AS limit_reached,
       CAST(CASE duration_type WHEN 'hours' THEN duration * 60 WHEN 'days' THEN duration * 1440 ELSE duration END AS BIGINT) AS duration_minutes
FROM offerings WHERE kind = 'package'
