-- Tier volume, lines and tracking ids per volume region.
WITH regioned AS (
{{regioned}}
)
SELECT region, count(tracking_id) AS volume, count(*) AS lines,
    count(*) FILTER (WHERE tracking_id IS NULL) AS null_tracking, count(DISTINCT tracking_id) AS distinct_tracking
FROM regioned WHERE region IS NOT NULL GROUP BY region
