-- Lines counted in one region's volume but priced by another region's tier.
WITH regioned AS (
{{regioned}}
),
j AS (
    SELECT r.tracking_id, r.region AS volume_region, l.region_grouping AS lane_region
    FROM regioned r LEFT JOIN lane_rates l ON r.from_city = l.ori_l2_name AND r.l2_name = l.dest_l2_name
)
SELECT volume_region, lane_region, count(*) AS parcel_lines, count(tracking_id) AS tracking_ids
FROM j WHERE volume_region IS DISTINCT FROM lane_region GROUP BY volume_region, lane_region
