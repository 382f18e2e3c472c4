-- Parts, first service and image of each offering.
SELECT id,
       len(list_filter(contents, lambda x: x.kind = 'service')) > 0 AS has_services,
       len(list_filter(contents, lambda x: x.kind = 'product')) > 0 AS has_products,
       len(list_filter(contents, lambda x: x.kind = 'attribute')) > 0 AS has_paid_attributes,
       list_filter(contents, lambda x: x.kind = 'service')[1].id AS primary_service_id,
       coalesce(picture_path, '') <> '' AS has_images,
       CASE WHEN coalesce(picture_path, '') <> '' THEN 'https://media.invalid' || picture_path ELSE '' END AS image_url
FROM offerings
