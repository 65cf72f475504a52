-- A region for each destination city missing from the region sheet, by its most frequent province.
WITH missing AS (
    SELECT * FROM parcels p WHERE l2_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM area_regions a WHERE a.l2_name = p.l2_name)
),
provinces AS (
    SELECT l2_name, l1_name, row_number() OVER (PARTITION BY l2_name ORDER BY count(*) DESC, l1_name) AS place
    FROM missing WHERE l1_name IS NOT NULL GROUP BY l2_name, l1_name
),
regions AS (
    SELECT l1_name, region_group, row_number() OVER (PARTITION BY l1_name ORDER BY count(DISTINCT l2_name) DESC, region_group) AS place
    FROM area_regions GROUP BY l1_name, region_group
)
SELECT m.l2_name, p.l1_name AS province, r.region_group AS region, m.uncounted
FROM (SELECT l2_name, count(tracking_id) AS uncounted FROM missing GROUP BY l2_name) m
LEFT JOIN provinces p ON p.l2_name = m.l2_name AND p.place = 1
LEFT JOIN regions r ON r.l1_name = p.l1_name AND r.place = 1
