-- Destination cities that no region-sheet row names.
WITH cities AS (
    SELECT l2_name, count(*) AS parcel_lines, count(tracking_id) AS tracking_ids FROM parcels GROUP BY l2_name
)
SELECT c.l2_name, c.parcel_lines, c.tracking_ids,
    EXISTS (SELECT 1 FROM lane_rates l WHERE l.dest_l2_name = c.l2_name) AS has_lane
FROM cities c
WHERE NOT EXISTS (SELECT 1 FROM area_regions a WHERE a.l2_name IS NOT DISTINCT FROM c.l2_name)
