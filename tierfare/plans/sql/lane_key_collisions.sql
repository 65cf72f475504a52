-- Lane keys shared by lanes with different origin and destination.
SELECT ori_l2_name || dest_l2_name AS lane_key,
    CAST(count(DISTINCT (ori_l2_name, dest_l2_name)) AS INTEGER) AS pairs, list_sort(list(lane_code)) AS lane_codes
FROM lane_rates WHERE ori_l2_name || dest_l2_name IS NOT NULL
GROUP BY ori_l2_name || dest_l2_name HAVING count(DISTINCT (ori_l2_name, dest_l2_name)) >= 2
