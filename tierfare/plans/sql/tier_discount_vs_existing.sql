-- What the volume tiers save against the existing rate, per pricing region.
WITH priced AS (
{{priced}}
),
s AS (
    SELECT lane_region, count(*) AS lines,
        CAST(coalesce(sum(base_charge), 0) AS DECIMAL(38,6)) AS base_charge,
        CAST(coalesce(sum(CAST(billable_weight * existing_rate_value AS DECIMAL(38,6))), 0) AS DECIMAL(38,6))
            AS existing_charge
    FROM priced WHERE reject_reason IS NULL AND existing_rate_value IS NOT NULL GROUP BY lane_region
)
SELECT *, CAST(existing_charge - base_charge AS DECIMAL(38,6)) AS discount,
    CASE WHEN existing_charge <> 0
        THEN CAST(existing_charge - base_charge AS DOUBLE) / CAST(existing_charge AS DOUBLE) END AS discount_share
FROM s
