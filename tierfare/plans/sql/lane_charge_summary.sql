-- Priced lines per origin and destination lane.
WITH priced AS (
{{priced}}
),
s AS (
    SELECT from_city, l2_name, count(*) AS lines, count(DISTINCT tracking_id) AS tracking_ids,
        CAST(coalesce(sum(billable_weight), 0) AS DECIMAL(38,6)) AS billable_weight,
        CAST(coalesce(sum(base_charge), 0) AS DECIMAL(38,6)) AS base_charge,
        CAST(coalesce(sum(return_charge), 0) AS DECIMAL(38,6)) AS return_charge
    FROM priced WHERE reject_reason IS NULL GROUP BY from_city, l2_name
)
SELECT *, CASE WHEN billable_weight <> 0 THEN CAST(base_charge AS DOUBLE) / CAST(billable_weight AS DOUBLE) END
    AS mean_rate
FROM s
