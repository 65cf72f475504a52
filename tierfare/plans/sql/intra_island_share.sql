-- Priced volume on intra-island lanes, per pricing region.
WITH priced AS (
{{priced}}
)
SELECT lane_region, count(*) AS lines,
    count(*) FILTER (WHERE intra_island = 'Yes') AS intra_lines,
    count(*) FILTER (WHERE intra_island IS NULL OR intra_island NOT IN ('Yes', 'No')) AS other_flag_lines,
    count(*) FILTER (WHERE intra_island = 'Yes') / count(*) AS intra_share
FROM priced WHERE reject_reason IS NULL GROUP BY lane_region
