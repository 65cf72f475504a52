-- Destination spellings that miss the region sheet only by case or white space.
WITH sheet AS (SELECT DISTINCT l2_name FROM area_regions WHERE l2_name IS NOT NULL),
folded AS (SELECT l2_name AS sheet_city, lower(trim(regexp_replace(l2_name, '\s+', ' ', 'g'))) AS f FROM sheet),
cities AS (SELECT l2_name, count(*) AS parcel_lines FROM parcels WHERE l2_name IS NOT NULL GROUP BY l2_name),
unmatched AS (SELECT * FROM cities WHERE l2_name NOT IN (SELECT l2_name FROM sheet))
SELECT u.l2_name, list_sort(list_distinct(list(fo.sheet_city))) AS candidates, u.parcel_lines
FROM unmatched u JOIN folded fo ON lower(trim(regexp_replace(u.l2_name, '\s+', ' ', 'g'))) = fo.f
GROUP BY u.l2_name, u.parcel_lines
