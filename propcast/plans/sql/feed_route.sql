-- One routable feed per event group, category and subcategory.
WITH c AS (SELECT name AS group_name, eventgroup_id, url_template, unnest(categories) AS c FROM feed_catalog),
s AS (SELECT group_name, eventgroup_id, url_template, c.name AS category_name, c.category_id AS category_id,
             unnest(c.subcategories) AS s FROM c)
SELECT group_name, eventgroup_id, category_name, category_id, s.name AS subcategory_name,
       s.subcategory_id AS subcategory_id,
       replace(replace(url_template, '{eventgroup_id}', eventgroup_id), '{category_id}', category_id) AS url,
       CASE WHEN category_name = 'player-stats' THEN 'season' ELSE 'weekly' END AS horizon
FROM s
