-- Rate card lanes no parcel of the month used.
SELECT lane_code, ori_l2_name, dest_l2_name, region_grouping FROM lane_rates l
WHERE NOT EXISTS (SELECT 1 FROM parcels p WHERE p.from_city = l.ori_l2_name AND p.l2_name = l.dest_l2_name)
