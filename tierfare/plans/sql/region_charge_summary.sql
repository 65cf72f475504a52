-- Rated lines per pricing region and tier.
WITH priced AS (
{{priced}}
)
SELECT lane_region, tier, count(*) AS lines, count(reject_reason) AS rejected,
    CAST(sum(billable_weight) AS DECIMAL(38,6)) AS billable_weight,
    CAST(sum(base_charge) AS DECIMAL(38,6)) AS base_charge,
    CAST(sum(return_charge) AS DECIMAL(38,6)) AS return_charge,
    count(return_charge) AS returns
FROM priced GROUP BY lane_region, tier
