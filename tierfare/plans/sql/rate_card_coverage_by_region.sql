-- Completeness and readability of the rate card per lane region.
WITH priced AS (
{{priced}}
),
rates AS (
    SELECT *, list_filter([existing_rate, tier_1_rate, tier_2_rate, tier_3_rate, tier_4_rate, tier_5_rate],
        lambda x: NOT regexp_full_match(trim(replace(x, ',', '')), '-?[0-9]+')
            OR TRY_CAST(trim(replace(x, ',', '')) AS BIGINT) IS NULL) AS bad
    FROM lane_rates
),
flags AS (
    SELECT r.region_grouping,
        len(r.bad) > 0 AS bad_lane,
        (SELECT count(*) FROM lane_rates d WHERE d.ori_l2_name = r.ori_l2_name AND d.dest_l2_name = r.dest_l2_name) > 1
            AS dup_lane,
        EXISTS (SELECT 1 FROM parcels p WHERE p.from_city = r.ori_l2_name AND p.l2_name = r.dest_l2_name) AS used
    FROM rates r
)
SELECT region_grouping AS lane_region, count(*) AS lanes, count(*) FILTER (WHERE bad_lane) AS bad_rate_lanes,
    count(*) FILTER (WHERE dup_lane) AS duplicate_lanes, count(*) FILTER (WHERE used) AS used_lanes,
    (SELECT count(*) FROM priced p WHERE p.lane_region = f.region_grouping AND p.reject_reason = 'bad_rate')
        AS bad_rate_lines
FROM flags f GROUP BY region_grouping
