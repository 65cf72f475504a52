-- Lookup keys that match more than one row.
SELECT 'area_regions' AS lookup, l2_name AS key_1, CAST(NULL AS VARCHAR) AS key_2, count(*) AS rows
FROM (SELECT DISTINCT l2_name, region_group FROM area_regions) GROUP BY l2_name HAVING count(*) > 1
UNION ALL
SELECT 'volume_tiers', dest_island, NULL, count(*) FROM volume_tiers GROUP BY dest_island HAVING count(*) > 1
UNION ALL
SELECT 'lane_rates', ori_l2_name, dest_l2_name, count(*) FROM lane_rates
GROUP BY ori_l2_name, dest_l2_name HAVING count(*) > 1
