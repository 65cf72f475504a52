-- Distinct city and region pairs of the region sheet, with the regions per city.
WITH pairs AS (SELECT DISTINCT l2_name, region_group FROM area_regions)
SELECT l2_name, region_group, CAST(count(*) OVER (PARTITION BY l2_name) AS INTEGER) AS regions FROM pairs
